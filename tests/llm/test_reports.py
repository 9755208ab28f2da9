"""Tests for the built-in reports and the corpus pipeline."""

import hashlib
import random

import duckdb
import pytest
from pyspark.sql.functions import length, size

import corpus_pipeline
from fenceline.llm import queries, queries_sql
from fenceline.llm.credentials import find_secrets
from fenceline.llm.personal_data import find_personal_data
from fenceline.sources.workspace import materialize_to_parquet
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_prose,
    with_conflicting_columns,
)


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def make_corpus_df(spark, texts, ids=None):
    sources = [None if i % 2 else "a" for i in range(len(texts))]
    docs = documents(spark, texts, ids, lang=[None] * len(texts), source=sources)
    return docs.withColumn("n_chars", length("text").cast("long"))


@pytest.mark.parametrize(
    "name", ["embedding_duplicates", "repeated_passages", "shingle_duplicates"]
)
def test_reports_match_reference_sql(spark, data_root, name):
    data_dir = data_root / "sf0.001"
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(table)
    expected = connection.sql(getattr(queries_sql, name.upper()))
    actual = getattr(queries, name)(spark, str(data_dir))
    assert actual.columns == expected.columns
    assert sorted(map(tuple, actual.collect())) == sorted(expected.fetchall())


@pytest.mark.parametrize(
    "report",
    [queries.secret_findings, queries.line_quality, queries.personal_data_findings],
)
def test_expression_reports_avoid_shuffles_and_python_udfs(
    spark, data_root, report, capsys
):
    report(spark, str(data_root / "sf0.001")).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


@pytest.mark.parametrize(
    ("operator", "result", "pattern"),
    [
        (find_secrets, "secrets", "AKIA[A-Z0-9]"),
        (find_personal_data, "personal_data", "++@[A-Za-z0-9-]"),
    ],
)
def test_filtering_on_findings_does_not_duplicate_regex_evaluation(
    spark, data_root, operator, result, pattern, capsys
):
    operator(queries.read_documents(spark, str(data_root / "sf0.001"))).filter(
        size(result) > 0
    ).explain()
    # The pattern appears twice in the plan: once to extract matches and once to compute their offsets.
    assert capsys.readouterr().out.count(pattern) == 2


def test_report_digests(spark, tmp_path):
    # The token and addresses are synthetic.
    text = "é token=0123456789abcdef user=me 10.0.0.1 a@b.example"
    make_corpus_df(spark, [text, None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    strong_secret_spans = "assign:2:24,hex:8:24"
    pii_spans = "email:42:53,ip:33:41"
    assert collect_sorted_by_id(queries.secret_findings(spark, str(tmp_path))) == [
        (
            0,
            1,
            0,
            1,
            sha256_hex(strong_secret_spans),
            f"{strong_secret_spans},identifier:25:32",
        ),
        (1, 0, 0, 0, sha256_hex(""), ""),
    ]
    assert collect_sorted_by_id(queries.personal_data_findings(spark, str(tmp_path)))[
        0
    ] == (0, 1, 1, 0, 0, sha256_hex(pii_spans), pii_spans)
    text_row, null_row = collect_sorted_by_id(
        queries.check_token_round_trip(spark, str(tmp_path))
    )
    assert (text_row.decoded_sha256, null_row) == (
        sha256_hex(text),
        (1, 0, sha256_hex(""), sha256_hex("")),
    )


def test_each_stage_transforms_previous_stage_output(spark):
    rng = random.Random(14)
    texts = [random_prose(rng, 20) for _ in range(60)]
    # The low-quality texts and the email address are synthetic.
    texts += ["!! ".join(text.upper().split()) for text in texts[:12]]
    texts += [
        texts[0],
        texts[1] + " The end.",
        random_prose(rng) + " Write to a@b.example today.",
        None,
    ]
    docs, outputs = make_corpus_df(spark, texts), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = materialize_to_parquet(stage(spark, docs, ""), name)
        outputs[name] = collect_sorted_by_id(docs)

    assert [row.doc_id for row in outputs["quality"]] == [*range(60), 72, 73, 74]
    assert [row.doc_id for row in outputs["near_duplicates"]] == [*range(60), 74]
    *unchanged, redacted = outputs["personal_data"]
    assert unchanged == outputs["near_duplicates"][:-1]
    assert (redacted.text, redacted.n_chars) == (
        texts[74].replace("a@b.example", "<EMAIL>"),
        len(redacted.text),
    )
    assert sum(row.source == "a" for row in outputs["mix"]) / len(
        outputs["mix"]
    ) == pytest.approx(5 / 7, abs=0.05)
    assert [row.doc_id for row in outputs["tokens"]] == [
        row.doc_id for row in outputs["mix"]
    ]
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0
        for row in outputs["tokens"]
    )


def test_stages_can_be_chained_without_materialization(spark):
    docs = make_corpus_df(
        spark, [random_prose(random.Random(seed)) for seed in range(10)]
    )
    for stage in (
        corpus_pipeline.redact,
        corpus_pipeline.mix,
        corpus_pipeline.redact,
        corpus_pipeline.tokenize,
    ):
        docs = stage(spark, docs, "")
    assert (
        docs.filter("n_tokens > 0").select("source", "round_trips").distinct().count()
        == 2
    )


@pytest.mark.parametrize(
    "texts",
    [[], [*EDGE_CASE_TEXTS, *[random_prose(random.Random(15), 3000)] * 3]],
    ids=["empty", "odd"],
)
def test_pipeline_handles_empty_and_edge_case_tables(spark, tmp_path, texts):
    docs = make_corpus_df(
        spark, texts, [*range(len(EDGE_CASE_TEXTS)), 50, 50, None][: len(texts)]
    )
    with_conflicting_columns(docs, "kept", "size", "key", "n_tokens").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(rows) == bool(texts)
    assert all(row.round_trips and row.kept == "mine" for row in rows)
