"""End-to-end pipeline tests on a small synthetic corpus with injected defects."""

from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tillwise.llm.queries import PACKING_TOKENIZER
from tillwise.llm.tokens import TOKEN_ID_DTYPE, resolve_vocabulary_path
from tillwise.sources.local import create_local_dataframe


def write_corpus(spark, corpus_dir, docs, labels):
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    create_local_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean = {seed: generate_text(seed, 80 + 20 * seed) for seed in range(80)}
    # These documents pass the quality rules, so only the classifier can filter them out.
    garbled = {
        seed: generate_text(seed, 150).replace("e", "3").replace("n", "q")
        for seed in range(100, 130)
    }
    injected = {
        200: clean[3],
        201: clean[40] + " one more",
        202: generate_text(202, 99).upper(),
        203: "spam " * 90,
    }
    injected |= {
        204: f"{generate_text(204, 90)} mail jo@example.org today",
        **dict(enumerate(EDGE_CASE_TEXTS, start=300)),
    }
    doc_ids, input_texts = zip(*(clean | garbled | injected).items(), (5, clean[5]))
    docs = with_conflicting_columns(
        make_documents_df(spark, input_texts, doc_ids), "score", "kept", "spans"
    )
    labels = [(doc_id, int(doc_id in clean)) for doc_id in clean | garbled]

    ids_by_doc = defaultdict(list)
    for segment in sorted(
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, docs, labels)
        ).collect()
    ):
        ids_by_doc[segment.doc_id] += np.frombuffer(
            segment.token_ids, TOKEN_ID_DTYPE
        ).tolist()
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(PACKING_TOKENIZER)))
    decoded_texts = {
        doc_id: tokenizer.decode(tokens[:-1]) for doc_id, tokens in ids_by_doc.items()
    }
    assert decoded_texts == clean | {
        204: f"{generate_text(204, 90)} mail [EMAIL] today"
    }


def test_empty_corpus_returns_no_rows_and_preserves_schema(spark, tmp_path):
    docs = make_documents_df(spark, [])
    corpus_dir = write_corpus(spark, tmp_path, docs, [])
    *filtered_dfs, segments_df = (
        stage(spark, docs, corpus_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert (
        all(df.dtypes == docs.dtypes and df.isEmpty() for df in filtered_dfs)
        and segments_df.isEmpty()
    )
