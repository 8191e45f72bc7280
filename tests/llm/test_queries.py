"""Schema, row preservation and reference SQL tests for the corpus queries, including edge cases."""

from __future__ import annotations

import pytest

from tests.support import bag, get_physical_plan, diff_against_sql
from tillhouse.llm import queries, sql
from tillhouse.llm.__main__ import main

EXPECTED_SCHEMAS = {
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string,"
    "block_score:double,host_words:array<string>,path_words:array<string>",
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.document_shards: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,"
    "slot:bigint,grown_shard:int",
    queries.document_tokens: "doc_id:bigint,token_ids:array<int>,n_tokens:bigint,"
    "round_trip:boolean",
    queries.embedding_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.packed_sequences: "doc_id:bigint,source:string,cluster:bigint,start:bigint,"
    "length:bigint,sequence_id:bigint,offset:bigint",
    queries.license_findings: "doc_id:bigint,n_words:bigint,n_base:bigint,first_word:bigint,"
    "last_word:bigint,base_labels:string,labels:string,score:double,"
    "matches:array<struct<start:bigint,length:bigint,label:string,template:int>>",
    queries.exact_duplicates: "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,"
    "text_sha256:string",
    queries.near_duplicates: "doc_id:bigint,fingerprint:string,component_id:bigint",
}
REFERENCE_SQL = {
    queries.url_verdicts: sql.URL_RULE_MATCHES,
    queries.license_findings: sql.LICENSE_PHRASE_PLACES,
    queries.exact_duplicates: sql.EXACT_DUPLICATES,
}


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_expected_schema_and_no_rows(spark, no_rows, query):
    result = query(spark, no_rows)
    assert result.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[query]}>"
    assert result.collect() == []


@pytest.mark.parametrize(
    "query", [q for q in EXPECTED_SCHEMAS if q is not queries.embedding_neighbours]
)
def test_rows_with_invalid_ids_are_preserved(spark, broken_ids, query):
    result = query(spark, broken_ids)
    if query is queries.packed_sequences:
        result = result.where("start = 0")
    table = "pages" if query is queries.url_verdicts else "documents"
    input_df = queries.read_table(spark, broken_ids, table)
    assert bag(row[:1] for row in result.collect()) == bag(
        input_df, input_df.columns[0]
    )


@pytest.mark.parametrize("inputs", ["larger_sample", "awkward"])
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(request, spark, query, inputs):
    input_dir = request.getfixturevalue(inputs)
    assert not diff_against_sql(
        query(spark, input_dir), input_dir, REFERENCE_SQL[query]
    )


@pytest.mark.parametrize("query", [queries.document_shards, queries.exact_duplicates])
def test_sharding_and_exact_deduplication_use_no_python_operators(spark, sample, query):
    plan = get_physical_plan(query(spark, sample))
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD"))


@pytest.mark.parametrize(
    "query",
    [queries.license_findings, queries.toxicity_scores, queries.document_languages],
)
def test_scoring_uses_one_udf_call_and_no_shuffle(spark, sample, query):
    plan = get_physical_plan(query(spark, sample).where("score > 0.1"))
    assert plan.count("apply(") == 1
    assert "Exchange" not in plan


def test_cli_writes_complete_result(spark, awkward, tmp_path):
    main(["license_findings", awkward, f"{tmp_path}/found"])
    docs = queries.read_table(spark, awkward, "documents")
    assert bag(spark.read.parquet(f"{tmp_path}/found"), "doc_id") == bag(docs, "doc_id")
