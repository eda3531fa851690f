"""Test the corpus pipeline on a corpus with one injected case per stage."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from loanscape.llm.queries import read_table
from tests.llm.support import generate_prose, collect_records, with_conflicting_columns

CLEAN_DOC_IDS = set(range(0, 80, 2))
BENCHMARK_QUESTION = generate_prose(1000, 30)
# The credential is fake, and the uppercase texts are intentionally corrupted.
INJECTED_DOCS = {
    100: generate_prose(100, 300).upper(),
    101: generate_prose(0, 300),
    102: f"{generate_prose(2, 300)} more",
    103: f"{generate_prose(103, 270)} {BENCHMARK_QUESTION}",
    104: f"{generate_prose(104, 300)} token=k3Jx9Qw7Lp in use.",
}


def write_corpus(data_dir, n_rows: int | None = None) -> str:
    texts = {
        n: (
            generate_prose(n, 300)
            if n in CLEAN_DOC_IDS
            else generate_prose(n, 300).upper()
        )
        for n in range(80)
    }
    rows = [*(texts | INJECTED_DOCS).items(), (4, texts[4])]
    tables = {
        "documents": [
            {
                "doc_id": n,
                "text": t,
                "lang": "en",
                "source": n % 3 and "web" or None,
                "n_chars": 1,
            }
            for n, t in rows
        ],
        "labels": [{"doc_id": n, "quality": int(n in CLEAN_DOC_IDS)} for n in texts],
        "benchmark": [{"item_id": 1, "text": BENCHMARK_QUESTION}],
    }
    for name, table in tables.items():
        pq.write_table(
            pa.Table.from_pylist(table)[:n_rows], data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_handles_its_injected_case(spark, scratch, tmp_path):
    data_dir = write_corpus(tmp_path)
    docs = with_conflicting_columns(
        read_table(spark, data_dir, "documents"), "score", "overlap", "copy"
    )
    columns, outputs = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = scratch.table(stage(spark, docs, data_dir))
        outputs.append(collect_records(docs))

    packed_ids = [doc_id for row in outputs[4] for doc_id in row["doc_ids"]]
    ids_by_stage = [
        *({row["doc_id"] for row in rows} for rows in outputs[:4]),
        set(packed_ids),
    ]
    assert all(CLEAN_DOC_IDS <= ids for ids in ids_by_stage)
    assert [ids - CLEAN_DOC_IDS for ids in ids_by_stage] == [
        {101, 102, 103, 104},
        {103, 104},
        *[{104}] * 3,
    ]
    (masked_row,) = (row for row in outputs[3] if row["doc_id"] == 104)
    assert masked_row["text"].endswith("token=<SECRET> in use.")
    assert (
        masked_row["n_chars"] == len(masked_row["text"])
        and masked_row["score"] == "extra"
    )
    assert len(packed_ids) == len(CLEAN_DOC_IDS) + 1


def test_null_and_empty_texts_fail_quality_filter_and_are_handled_by_later_stages(
    spark, scratch, tmp_path
):
    data_dir = write_corpus(tmp_path, n_rows=0)
    schema = read_table(spark, data_dir, "documents").schema
    docs = spark.createDataFrame(
        [(1, None, None, None, None), (2, "", "en", "web", 0)], schema
    )
    assert corpus_pipeline.drop_low_quality(spark, docs, data_dir).isEmpty()
    for _, stage in corpus_pipeline.STAGES[1:]:
        docs = scratch.table(stage(spark, docs, data_dir))
    assert [(row["doc_ids"], row["n_tokens"]) for row in collect_records(docs)] == [
        ([1], 1)
    ]


def test_sequence_tokens_match_cleaned_documents(spark, tmp_path):
    data_dir = write_corpus(tmp_path, n_rows=0)
    output_dir = str(tmp_path / "out")
    duplicate_text = generate_prose(1, 50)
    unique_text = generate_prose(2, 50)
    long_text = generate_prose(3, 5000)
    rows = [
        (1, duplicate_text),
        (2, duplicate_text),
        (2, unique_text),
        (None, long_text),
        (4, INJECTED_DOCS[104]),
    ]
    docs = [{"doc_id": n, "text": text, "source": "web"} for n, text in rows]
    pq.write_table(pa.Table.from_pylist(docs), tmp_path / "documents.parquet")

    sequences = collect_records(
        corpus_pipeline.write_training_data(spark, data_dir, output_dir)
    )
    pieces_by_doc = {}
    cleaned_texts = {
        r["doc_id"]: r["text"]
        for r in collect_records(read_table(spark, output_dir, "documents"))
    }
    masked_text = INJECTED_DOCS[104].replace("k3Jx9Qw7Lp", "<SECRET>")
    assert cleaned_texts == {
        1: duplicate_text,
        2: unique_text,
        None: long_text,
        4: masked_text,
    }
    for row in sequences:
        ids = np.frombuffer(row["ids"], "<u4")
        assert len(ids) == row["n_tokens"] <= 2048
        for doc_id, *piece in zip(
            row["doc_ids"], row["starts"], np.split(ids, row["offsets"][1:])
        ):
            pieces_by_doc.setdefault(doc_id, []).append(piece)

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    actual = {
        n: [token for _, ids in sorted(pieces) for token in ids]
        for n, pieces in pieces_by_doc.items()
    }
    assert actual == {
        n: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for n, text in cleaned_texts.items()
    }


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.build_training_sequences(
            spark, write_corpus(tmp_path, n_rows=0)
        ).count()
        == 0
    )
