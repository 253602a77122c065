"""Lossless round-trip tests for the rANS entropy coder and token files."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import rows
from tests.llm.samples import documents, random_prose, token_ids
from weftline.llm import token_files
from weftline.llm.rans import RansCoder, normalize_frequencies


@pytest.mark.parametrize("n_symbols", [0, 1, 511, 1025, 200_003])
@pytest.mark.parametrize("n_kinds", [1, 3, 70_000])
def test_symbols_round_trip_and_compress_near_entropy_bound(n_symbols, n_kinds):
    symbols = np.random.default_rng(0).zipf(1.3, n_symbols) % n_kinds
    counts = np.bincount(symbols, minlength=n_kinds)
    coder = RansCoder(normalize_frequencies(counts))
    states, words = coder.encode(symbols)
    assert coder.decode(states, words, n_symbols).tolist() == symbols.tolist()
    entropy_bytes = -np.log2(counts[symbols] / max(n_symbols, 1)).sum() / 8
    assert words.nbytes <= 1.01 * entropy_bytes


def test_encode_rejects_zero_frequency_symbol():
    with pytest.raises(ValueError, match="missing"):
        RansCoder(normalize_frequencies(np.array([4, 0, 1]))).encode(np.array([0, 1]))


def test_decode_detects_corruption_and_frequency_table_mismatch():
    coder, other_coder = (
        RansCoder(normalize_frequencies(np.array(counts)))
        for counts in ([4, 2, 1], [1, 2, 4])
    )
    block = token_files.encode_block(
        coder, 7, pa.array([5, None]), np.array([1, 2]), np.array([2, 0, 2])
    )
    assert token_files.decode_block(coder, block).to_pydict()["start"] == [7, 8]
    with pytest.raises(ValueError, match="another frequency table"):
        token_files.decode_block(other_coder, block)
    for pos in range(len(block)):
        # Flip one bit to simulate corruption.
        with pytest.raises(ValueError, match="damaged"):
            token_files.decode_block(
                coder, block[:pos] + bytes([block[pos] ^ 1]) + block[pos + 1 :]
            )


def test_documents_round_trip_in_order_across_blocks_and_files(
    spark, tmp_path, byte_tokenizer
):
    docs = [
        (-5, None),
        (-4, ""),
        *[(-3, "twice")] * 2,
        *((n << 32, random_prose(n, n)) for n in range(150)),
    ]
    docs += [(1 << 50, random_prose(0, 30_000)), (None, "no id")]
    path = str(tmp_path / "token ids")
    manifest_df = token_files.write_token_files(
        documents(spark, docs[::-1]),
        path,
        byte_tokenizer,
        end_id=2,
        block_tokens=500,
        file_bytes=1500,
    )
    encoded_docs = token_ids(byte_tokenizer, [text for _, text in docs])
    starts = accumulate((len(encoded) // 4 for encoded in encoded_docs), initial=0)
    expected = [
        (doc_id, start, len(encoded) // 4, encoded)
        for (doc_id, _), start, encoded in zip(docs, starts, encoded_docs)
    ]
    assert [
        tuple(row)
        for row in token_files.read_token_files(spark, path).orderBy("start").collect()
    ] == expected
    assert (
        rows(token_files.read_token_files(spark, path, between=(-4, 0)))
        == expected[1:5]
    )

    blocks = manifest_df.orderBy("file", "first_byte").collect()
    assert [block.first_token for block in blocks[1:]] == list(
        accumulate(b.n_tokens for b in blocks[:-1])
    )
    file_names = {block.file for block in blocks}
    assert 8 < len(file_names) < len(blocks)
    assert {file.name for file in (tmp_path / "token ids").iterdir()} == file_names | {
        "frequencies.u32",
        "manifest.parquet",
    }


def test_handles_empty_input_and_rejects_existing_directory(
    spark, tmp_path, byte_tokenizer
):
    token_files.write_token_files(
        documents(spark, []), str(tmp_path / "ids"), byte_tokenizer, end_id=2
    )
    assert rows(token_files.read_token_files(spark, str(tmp_path / "ids"))) == []
    with pytest.raises(FileExistsError):
        token_files.write_token_files(
            documents(spark, []), str(tmp_path / "ids"), byte_tokenizer, end_id=2
        )
