"""Tests that executor code and broadcast values deserialize without the package installed."""

import pickle
import subprocess
import sys

from pyspark import SparkContext, cloudpickle

from tests.helpers import TEXTS_SCHEMA, frame
from tests.llm.samples import ITEMS_SCHEMA, random_prose
from weftline.llm import (
    chosen_paths,
    hard_negatives,
    language_model,
    lexical_search,
    near_duplicates,
    neighbours,
    packing,
    quality,
    site_templates,
    suffix_dedup,
    tallies,
    tiles,
    token_files,
    warc,
)

EXECUTOR_CALLABLES = {
    chosen_paths: "_finish",
    hard_negatives: "grow_tree _search",
    language_model: "_tokenise _request _deleted_events _score",
    lexical_search: "_item_terms _restrict _search",
    near_duplicates: "_sketch _list_links _summarise_links",
    neighbours: "_build _search _graph_proposer _exact_proposer",
    packing: "SharedTokenizer plan_pool",
    quality: "_tally _measure",
    site_templates: "_fingerprint _extract",
    suffix_dedup: "_route _judge _cut_out",
    tallies: "_answer _merge _pass_on _hand_back",
    tiles: "_shingle",
    token_files: "_tokenise _write_blocks _read_blocks",
    warc: "_write_shards _read_files",
}


def unpickle_without_package(pickled):
    program = "import pickle, sys; sys.modules['weftline'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", program], input=pickled, check=True)


def test_executor_callables_unpickle_without_package():
    callables = [
        getattr(module, name)
        for module, names in EXECUTOR_CALLABLES.items()
        for name in names.split()
    ]
    unpickle_without_package(cloudpickle.dumps(callables))


def test_broadcast_values_unpickle_without_package(spark, monkeypatch, word_tokenizer):
    broadcast_values = []
    original_broadcast = SparkContext.broadcast

    def spy_broadcast(context, value):
        broadcast_values.append(value)
        return original_broadcast(context, value)

    monkeypatch.setattr(SparkContext, "broadcast", spy_broadcast)
    docs_df = frame(spark, [(1, random_prose(1, 50))], TEXTS_SCHEMA)
    lexical_search.rank_documents(docs_df, frame(spark, [(1, "the")], ITEMS_SCHEMA))
    quality.keep_good(docs_df)
    packing.pack_documents(docs_df, word_tokenizer, end_id=2)
    assert len(broadcast_values) >= 4
    unpickle_without_package(pickle.dumps(broadcast_values))
