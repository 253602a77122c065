"""Entry point for ``python -m weftline`` and ``spark-submit``."""

import sys

from weftline.cli import main

sys.exit(main())
