import corpus_pipeline
from forkcast.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import rows


def write_corpus(spark, folder, texts, labels):
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    table(spark, list(enumerate(labels)), "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    # "zorblat" is a placeholder for toxic language.
    write_corpus(
        spark,
        tmp_path,
        [f"{'zorblat ' * (n % 2)}{generate_text(n + 100, 60)}" for n in range(600)],
        [0, 1] * 300,
    )
    clean = generate_text(1, 60)
    original = generate_text(2, 600)
    passage = generate_text(3, 60)
    texts = [
        clean,
        f"Home | News | Contact\n{generate_text(4, 60)}",
        " | ".join(generate_text(5, 60).split()),
        f"{generate_text(6, 30)} zorblat {generate_text(7, 30)}",
        original,
        f"{original} More.",
        f"{generate_text(8, 80)}1{passage}",
        f"{generate_text(9, 80)}2{passage}",
        passage,
        *EDGE_CASE_TEXTS,
    ]
    docs, stage_outputs = documents(spark, texts), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(
            stage(spark, with_clashing_columns(docs), str(tmp_path)), "stage"
        )
        assert (
            docs.dtypes == documents(spark, []).dtypes
            and docs.where("n_chars != length(text)").isEmpty()
        )
        stage_outputs.append(dict(docs.select("doc_id", "text").collect()))
    assert [sorted(output) for output in stage_outputs[:3]] == [
        [0, 1, 3, 4, 5, 6, 7, 8],
        [0, 1, 4, 5, 6, 7, 8],
        [0, 1, 4, 6, 7, 8],
    ]
    assert stage_outputs[3] == {
        0: clean,
        1: generate_text(4, 60),
        4: original,
        6: f"{generate_text(8, 80)}1",
        7: f"{generate_text(9, 80)}2",
    }
    packed = corpus_pipeline.pack_sequences(
        spark, with_clashing_columns(docs), str(tmp_path)
    )
    assert rows(packed.select("doc_id")) == rows(docs.select("doc_id"))


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_filters_and_packs_sample_corpus(spark, data_dir):
    packed = corpus_pipeline.run(spark, data_dir)
    input_count = spark.read.parquet(f"{data_dir}/documents.parquet").count()
    assert 0.4 < packed.select("doc_id").distinct().count() / input_count < 0.9
    assert packed.where(
        "offset + length > 4096 OR octet_length(ids) != 4 * length"
    ).isEmpty()
