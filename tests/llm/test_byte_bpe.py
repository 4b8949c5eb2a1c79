import hashlib
import random

import pytest
import tiktoken

from forkcast.llm import jobs
from forkcast.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, read_ranks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import rows

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def tiktoken_ids(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("file", [jobs.BYTE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_encoding_matches_tiktoken_and_round_trips(spark, file):
    rng = random.Random(0)
    alphabet = [
        *"    \n\t\r\x0b\x1c\x85\u00a0\u2003'''aastlre.!19²é▁Ā日🙂\0",
        "'ll",
        "the",
    ]
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 30))) for _ in range(3000)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a" * 20_001,
        " " * 5000 + "x",
        "=" * 999,
        generate_text(1, 200_000),
    ]
    ranks = read_ranks(jobs.tokenizer_path(file))
    bpe, encode = ByteBpe(ranks), tiktoken_ids(ranks)
    result = bpe.decode(
        bpe.encode(with_clashing_columns(documents(spark, texts)))
    ).select("doc_id", "ids", "decoded")
    assert rows(result, "doc_id") == [
        (i, encode(text or ""), (text or "").encode()) for i, text in enumerate(texts)
    ]


def test_token_unreachable_by_merges_only_matches_whole_pretoken(spark):
    ranks = SINGLE_BYTES | {b"abc": 256, b"aa": 257}
    text = "abc.abcd aaa"
    assert ByteBpe(ranks).encode(documents(spark, [text])).first().ids == tiktoken_ids(
        ranks
    )(text)


def test_handles_empty_and_null_input(spark):
    bpe = ByteBpe(SINGLE_BYTES)
    assert bpe.decode(bpe.encode(documents(spark, []))).collect() == []
    ids_df = table(spark, [(None,), ([],), ([104, None, 105],)], "ids array<int>")
    assert [row.decoded for row in bpe.decode(ids_df).collect()] == [b"", b"", b"hi"]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        ByteBpe({b"a": 0})


def test_round_trip_job_digests_match_tiktoken(spark, data_dir):
    encode = tiktoken_ids(read_ranks(jobs.tokenizer_path(jobs.BYTE_RANKS_FILE)))

    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert rows(jobs.token_round_trip(spark, data_dir)) == [
        (
            doc_id,
            len(encode(text)),
            sha256(" ".join(map(str, encode(text)))),
            sha256(text),
        )
        for doc_id, text in rows(
            jobs.read_corpus_table(spark, data_dir, "documents").select(
                "doc_id", "text"
            )
        )
    ]
