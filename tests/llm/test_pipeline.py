"""End-to-end tests that the packed output reflects every stage of the corpus pipeline."""

from collections import defaultdict

import numpy as np

import corpus_pipeline
from mailyield.llm.queries import PACKING_TOKENIZER
from mailyield.sources.literals import create_literal_df
from mailyield.sources.scratch import materialize
from tests.comparing import collect_rows
from tests.explaining import assert_scalable, written_frames
from tests.faults import simulate_shuffle_loss
from tests.llm.corpus import make_documents, mutate_text, generate_text, token_ids

BENCHMARK_ITEM = generate_text(99, 20)


def write_corpus(spark, path, docs) -> str:
    docs.write.parquet(str(path / "documents.parquet"))
    benchmark_df = create_literal_df(
        spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def test_each_stage_filters_or_redacts_expected_documents(spark, tmp_path, as_if_large):
    clean_texts = {
        0: generate_text(0, 200),
        1: generate_text(1, 20_000),
        2: generate_text(2, 3),
    }
    dirty_rows = [
        (0, clean_texts[0]),
        (None, generate_text(3, 50)),
        *[(10, None), (11, ""), (12, "123 456"), (13, "ωμέγα άλφα")],
        *[(20, clean_texts[0].upper()), (21, mutate_text(clean_texts[1], 0, 100))],
        (30, f"{generate_text(4, 100)} {BENCHMARK_ITEM} {generate_text(5, 100)}"),
        # Dummy password.
        (40, f"{generate_text(6, 100)} password=hunter22"),
    ]
    ids, texts = zip(*clean_texts.items(), *dirty_rows, strict=True)
    docs = make_documents(
        spark, texts, ids, langs=[None if n == 13 else "en" for n in ids]
    )
    corpus_dir = write_corpus(spark, tmp_path, docs)
    input_dtypes = docs.dtypes
    ids_by_stage = []
    with written_frames() as written_dfs:
        for _, stage in corpus_pipeline.STAGES:
            assert docs.dtypes == input_dtypes
            result = stage(spark, docs, corpus_dir)
            simulate_shuffle_loss(spark)
            docs = materialize(result)
            ids_by_stage.append([doc_id for (doc_id,) in collect_rows(docs, "doc_id")])
    assert ids_by_stage[:4] == [
        [None, 0, 0, 1, 2, 20, 21, 30, 40],
        [0, 1, 2, 30, 40],
        [0, 1, 2, 40],
        [0, 1, 2, 40],
    ]

    tokens_by_doc = defaultdict(list)
    for doc_id, _, tokens in collect_rows(docs, "doc_id", "piece", "token_ids"):
        tokens_by_doc[doc_id] += np.frombuffer(tokens, "<u4").tolist()
    expected = {**clean_texts, 40: f"{generate_text(6, 100)} password=[REDACTED]"}
    assert tokens_by_doc == {
        n: token_ids(PACKING_TOKENIZER, text) for n, text in expected.items()
    }
    for df in written_dfs:
        assert_scalable(df)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, make_documents(spark, []))
    assert collect_rows(corpus_pipeline.run(spark, corpus_dir)) == []
