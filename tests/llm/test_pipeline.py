"""End-to-end pipeline tests and checks shared by all corpus jobs."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgersift.llm import queries, sql
from ledgersift.llm.chunks import load_tokenizer
from ledgersift.llm.corpus import SCHEMAS
from ledgersift.sources.tables import table_path
from tests.helpers import assert_matches_sql, make_df, job_name
from tests.llm.texts import generate_text, replace_random_words

RESULT_COLUMNS = {
    queries.token_counts: "n_bytes bigint, n_tokens bigint, over_limit boolean",
    queries.toxicity_scores: """held_out boolean, score double, predicted int,
        language_threshold double, rejected boolean""",
    queries.near_duplicates: "n_shingles bigint, component_id bigint, kept boolean",
    queries.text_likelihoods: """held_out boolean, n_tokens bigint, n_known bigint,
        train_tokens bigint, base_score double, score double""",
    queries.languages: "held_out boolean, lang_pred string, score double",
    queries.repeated_windows: "n_words bigint, n_removed bigint, kept_sha256 string",
    queries.repeated_bytes: "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    queries.quality_verdicts: """n_words bigint, word_chars bigint, n_symbols bigint,
        n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean,
        failure_bits bigint, policy_version int""",
    queries.contamination: "contaminated boolean, item_ids array<bigint>, min_distance int",
    queries.packed_pieces: """start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint,
        sequence_id bigint, offset bigint""",
}


def write_input_tables(spark, input_dir, **tables):
    for name, schema in SCHEMAS.items():
        make_df(spark, tables.get(name, []), schema).write.parquet(
            table_path(input_dir, name)
        )
    return str(input_dir)


@pytest.fixture(scope="module", params=[0, 2], ids=["no rows", "null rows"])
def blank_tables(spark, tmp_path_factory, request):
    tables = dict.fromkeys(SCHEMAS, [{}] * request.param)
    return (
        write_input_tables(spark, tmp_path_factory.mktemp("blank"), **tables),
        request.param,
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.near_duplicates, sql.NEAR_DUPLICATES),
        (queries.repeated_windows, sql.REPEATED_WINDOWS),
        (queries.quality_verdicts, sql.QUALITY_VERDICTS),
    ],
    ids=job_name,
)
def test_job_matches_sql(spark, larger_dir, job, statement):
    assert assert_matches_sql(job(spark, larger_dir), larger_dir, statement)


@pytest.mark.parametrize("job", RESULT_COLUMNS, ids=job_name)
def test_job_returns_expected_schema_for_empty_or_null_input(spark, blank_tables, job):
    input_dir, n_rows = blank_tables
    result_df = job(spark, input_dir)
    assert (
        result_df.dtypes
        == make_df(spark, [], f"doc_id bigint, {RESULT_COLUMNS[job]}").dtypes
    )
    assert len(result_df.collect()) == n_rows


def test_pipeline_handles_empty_or_null_input(spark, blank_tables):
    input_dir, n_rows = blank_tables
    pieces = corpus_pipeline.run(spark, input_dir).collect()
    assert [piece.ids for piece in pieces] == [bytes(4)] * n_rows


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    input_dir = write_input_tables(spark, tmp_path, documents=[(1, "a"), (2, "b")])
    stage_calls = []

    def first_stage(spark, docs_df, data_dir):
        stage_calls.append("first")
        return docs_df.where("doc_id = 2")

    def second_stage(spark, docs_df, data_dir):
        stage_calls.append("second")
        return docs_df.where(
            f"assert_true({len(stage_calls)} > doc_id, 'stopped by the test') IS NULL"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(Exception, match="stopped by the test"):
        corpus_pipeline.run(spark, input_dir, f"{input_dir}/out")
    for _ in range(2):
        (row,) = corpus_pipeline.run(spark, input_dir, f"{input_dir}/out").collect()
        assert (row.text, stage_calls) == ("b", ["first", "second", "second"])
    with pytest.raises(ValueError, match="other tables"):
        corpus_pipeline.run(spark, f"{input_dir}/elsewhere", f"{input_dir}/out")


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    # The insult "zork" and the benchmark item are synthetic test data.
    benchmark_item = "Which river runs through the old town of Velmoria?"
    passage = generate_text("shared", 60)
    clean = {n: generate_text(n, 80) for n in range(100)}
    clean |= {100: None, 101: "", None: generate_text("long", 30_000)}
    toxic = {n: f"{generate_text(n, 80)} zork zork" for n in range(200, 240)}
    duplicates = {300: clean[2], 301: replace_random_words(clean[3], 1, 0)}
    overlapping = {400: f"<{passage}>", 401: f"{generate_text(401, 90)}({passage})"}
    texts = (
        clean
        | toxic
        | duplicates
        | overlapping
        | {500: f"{generate_text(500, 80)} {benchmark_item}"}
    )
    rows = [
        (n, text, "en", "web", text and len(text) or 0) for n, text in texts.items()
    ]
    labels = [(n, 1, int(n in toxic)) for n in [*range(100), *toxic]]
    tables = {
        "documents": rows + rows[:1],
        "labels": labels,
        "benchmark": [(1, benchmark_item)],
    }
    input_dir = write_input_tables(spark, tmp_path, **tables)

    pieces = (
        corpus_pipeline.run(spark, input_dir, f"{input_dir}/out")
        .orderBy("start")
        .collect()
    )
    stage_dfs = [
        spark.read.parquet(f"{input_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == make_df(spark, [], SCHEMAS["documents"]).dtypes for df in stage_dfs
    )
    assert [df.count() - len(clean) for df in stage_dfs] == [6, 3, 3, 2]
    ids_by_doc = {}
    for piece in pieces:
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = load_tokenizer(queries.PACKING_TOKENIZER)
    decoded = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }
    assert decoded == clean | {100: "", 400: "<>", 401: f"{generate_text(401, 90)}()"}


def test_packing_tokenizer_is_loaded_only_on_executors(spark, monkeypatch):
    text = generate_text(1, 30)
    token_ids = (
        load_tokenizer(queries.PACKING_TOKENIZER)
        .encode(text, add_special_tokens=False)
        .ids
    )
    # Python workers run in separate processes, so these patches affect only the driver.
    for loader_name in ("from_file", "from_buffer", "from_str"):
        monkeypatch.setattr(Tokenizer, loader_name, None)
    docs_df = make_df(spark, [(1, text)], "doc_id bigint, text string")
    pieces = corpus_pipeline.pack(spark, docs_df, "").orderBy("start").collect()
    assert np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist() == [
        *token_ids,
        0,
    ]
