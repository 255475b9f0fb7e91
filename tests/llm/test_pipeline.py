import pytest

import corpus_pipeline
from marketstrata.session import create_local_df
from marketstrata.sources.scratch import materialize_as_parquet
from tests.llm.support import corpus, edited, generate_text, collect_tuples


def write_tables(spark, output_dir, documents, labels, benchmark_items):
    corpus(spark, documents).write.parquet(f"{output_dir}/documents.parquet")
    create_local_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    create_local_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write the input tables and return their directory.

    IDs 0-90 are clean. Each other ID range is removed by one pipeline stage.
    """
    benchmark_item = generate_text(5000, 30)
    clean_docs = [
        *((doc_id, generate_text(doc_id, 40 + 5 * doc_id)) for doc_id in range(90)),
        (90, generate_text(90, 20_000)),
    ]
    low_quality_docs = [
        (100 + i, generate_text(i + 100, 80).replace(" ", "### ")) for i in range(30)
    ]
    documents = [
        *clean_docs,
        *low_quality_docs,
        (130, None),
        (131, " "),
        (-200, clean_docs[10][1]),
        clean_docs[11],
        (300, edited(clean_docs[80][1], 1, 3)),
        (400, f"{generate_text(400, 100)} {benchmark_item}"),
    ]
    labels = [
        (doc_id, int(doc_id < 100))
        for doc_id, _ in clean_docs[::2] + low_quality_docs[::2]
    ]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents,
        labels,
        [(1, benchmark_item)],
    )


def test_each_stage_drops_expected_documents_and_tolerates_executor_loss(
    spark, planted, lose_executors
):
    docs_df = spark.read.parquet(f"{planted}/documents.parquet")
    expected_dtypes = docs_df.dtypes
    extra_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = stage(spark, docs_df, planted)
        lose_executors()
        docs_df = materialize_as_parquet(filtered_df, "test")
        doc_ids = [doc_id for (doc_id,) in collect_tuples(docs_df.select("doc_id"))]
        for doc_id in range(91):
            doc_ids.remove(doc_id)
        extra_ids_by_stage.append(sorted(doc_ids))
        assert docs_df.dtypes == expected_dtypes
    assert extra_ids_by_stage == [[-200, 11, 300, 400], [300, 400], [400], []]


def test_cli_writes_clean_documents_as_sequences(spark, planted, tmp_path):
    corpus_pipeline.main([planted, f"{tmp_path}/sequences"])
    sequences = collect_tuples(
        spark.read.parquet(f"{tmp_path}/sequences").select("ids", "pieces")
    )
    assert sorted(
        piece["doc_id"]
        for _, pieces in sequences
        for piece in pieces
        if piece["piece"] == 0
    ) == list(range(91))
    assert all(
        len(token_bytes) == 4 * sum(piece["length"] for piece in pieces) <= 4 * 2048
        for token_bytes, pieces in sequences
    )


def test_handles_empty_tables(spark, tmp_path):
    assert not collect_tuples(
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], []))
    )
