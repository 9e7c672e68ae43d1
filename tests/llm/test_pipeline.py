from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starloom.llm.packing import TOKEN_ID_DTYPE
from starloom.llm.queries import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from tests.shop import create_df

BENCHMARK_ITEM = generate_text(900, 30)
CLEAN_DOCS = [(n, generate_text(n, 80)) for n in range(100, 200)]

# Synthetic documents, each targeting one pipeline stage.
DIRTY_DOCS = [
    (20, generate_text(20, 80).replace(" ", "$$$ ")),
    (300, generate_text(100, 80)),
    (301, replace_random_words(generate_text(101, 80), 1, seed=1)),
    (302, f"{generate_text(302, 80)} {BENCHMARK_ITEM}"),
    (303, f"{generate_text(303, 80)} jo@example.org"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": create_documents_df(
            spark, EDGE_CASE_ROWS + CLEAN_DOCS + DIRTY_DOCS
        ),
        "labels": create_df(
            spark, "doc_id long, quality int", [(doc_id, 1) for doc_id, _ in CLEAN_DOCS]
        ),
        "benchmark": create_df(
            spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_pipeline_outputs_exactly_the_cleaned_documents(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).orderBy("piece").collect()
    token_ids_by_doc = defaultdict(list)
    for piece in pieces:
        token_ids_by_doc[piece.doc_id] += np.frombuffer(
            piece.ids, TOKEN_ID_DTYPE
        ).tolist()
    assert token_ids_by_doc.pop(7).count(2) == 2
    decode = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json")).decode
    retained_edge_cases = {
        doc_id: text for doc_id, text in EDGE_CASE_ROWS if doc_id in (6, 9, None)
    }
    expected = (
        retained_edge_cases
        | dict(CLEAN_DOCS)
        | {303: f"{generate_text(303, 80)} [EMAIL]"}
    )
    assert {
        doc_id: decode(token_ids[:-1]) for doc_id, token_ids in token_ids_by_doc.items()
    } == expected


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_cleaning_stage_preserves_schema_and_retained_rows(spark, folder, name, rows):
    docs_df = create_documents_df(spark, rows)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder)
    retained_rows = set(result_df.collect())
    assert result_df.dtypes == docs_df.dtypes
    assert retained_rows <= set(docs_df.collect()) and bool(retained_rows) == bool(rows)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_packing_includes_every_row(spark, folder, rows):
    pieces_df = corpus_pipeline.pack(spark, create_documents_df(spark, rows), folder)
    assert pieces_df.filter("piece = 0").count() == len(rows)
