"""Entry point for ``python -m weftline.llm``."""

import sys

from weftline.llm.cli import main

sys.exit(main())
