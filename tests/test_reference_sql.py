"""Each job against its reference SQL, run by DuckDB over the same tables.

Jobs run on the regular tables and on the small copy with nulls, repeated
rows and repeated keys, where a strict build has to refuse a faulty key.
"""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from entityforge.jobs import elections, joined, records, results, tallies, upkeep
from entityforge.streaming import leaders
from helpers import duckdb_rows, normalised, spark_rows

CASES = [
    (records.build_example_entity, records.EXAMPLE_ENTITY_SQL),
    (records.build_other_entity, records.OTHER_ENTITY_SQL),
    (records.build_entity_set, records.ENTITY_SET_SQL),
    (records.entity_chain_three_levels, records.SUMMARY_ENTITY_SQL),
    (records.entity_as_source, records.EXAMPLE_DIGEST_SQL),
    (records.project_attributes, records.PROJECTED_ATTRIBUTES_SQL),
    (records.conform_to_schema, records.CONFORMED_SECOND_SQL),
    (records.fn_string_to_int, records.PARSED_SECOND_SQL),
    (records.mode_all, records.SECOND_ALL_MODES_SQL),
    (records.join_one_to_one, records.FIRST_SECOND_JOIN_SQL),
    (records.combine_across_sources_order, records.MIXED_ARGUMENTS_SQL),
    (records.key_by_id, records.KEYED_THIRD_SQL),
    (records.union_sources, records.UNION_WITH_ORIGIN_SQL),
    (records.cogroup_by_key, records.ROWS_PER_KEY_SQL),
    (records.duplicate_keys, records.REPEATED_KEYS_SQL),
    (records.missing_keys, records.ONE_SIDED_KEYS_SQL),
    (records.null_keys, records.NULL_KEY_COUNTS_SQL),
    (records.key_fault_summary, records.KEY_FAULTS_SQL),
    (records.read_with_reader_schema, records.READER_SCHEMA_SQL),
    (records.entity_sink_roundtrip, records.TYPED_SECOND_SQL),
    (elections.build_province_dimension, elections.PROVINCE_DIMENSION_SQL),
    (elections.province_rollup_from_districts, elections.PROVINCE_DIMENSION_SQL),
    (elections.build_district_dimension, elections.DISTRICT_DIMENSION_SQL),
    (elections.build_candidate_dimension, elections.CANDIDATE_DIMENSION_SQL),
    (elections.fn_identity, elections.RENAMED_COLUMNS_SQL),
    (elections.fn_combine_strings, elections.COMBINED_LABEL_SQL),
    (elections.fn_keep_english_name, elections.ENGLISH_DISTRICT_NAME_SQL),
    (elections.fn_surrogate_key, elections.PROVINCE_KEY_SQL),
    (elections.fn_surrogate_key_multi, elections.DISTRICT_KEY_SQL),
    (elections.fn_sum, elections.VOTES_PLUS_MARGINS_SQL),
    (elections.user_function, elections.CANDIDATE_INITIALS_SQL),
    (elections.mode_unique, elections.DISTINCT_PROVINCES_SQL),
    (elections.mode_unique_pair, elections.DISTINCT_ELECTION_PROVINCES_SQL),
    (elections.mode_sum, elections.VOTES_PER_RESULT_SQL),
    (elections.occupation_vote_totals, elections.OCCUPATION_TOTALS_SQL),
    (elections.election_province_totals, elections.ELECTION_PROVINCE_TOTALS_SQL),
    (elections.province_label_variants, elections.LABEL_VARIANTS_SQL),
    (elections.repeated_result_rows, elections.REPEATED_ROWS_SQL),
    (elections.surrogate_key_collisions, elections.SURROGATE_COLLISIONS_SQL),
    (results.build_results_star, results.RESULT_FACTS_SQL),
    (results.final_district_results, results.FINAL_RESULTS_SQL),
    (upkeep.entity_rebuild_diff, upkeep.REBUILD_CHANGES_SQL),
    (joined.build_nation_dimension, joined.NATION_TOTALS_SQL),
    (joined.build_with_user_functions, joined.ACTIVITY_SQL),
    (joined.build_customer_entity, joined.CUSTOMER_SQL),
    (upkeep.republish_entity, upkeep.LATEST_SECOND_SQL),
    (upkeep.restore_published_entity, upkeep.RESTORED_SECOND_SQL),
    (tallies.build_clean_province_dimension, tallies.CLEAN_PROVINCE_SQL),
    (tallies.build_tally_history, tallies.TALLY_HISTORY_SQL),
    (leaders.stream_district_leaders, leaders.DISTRICT_LEADERS_SQL),
]

# Jobs that must refuse the small copy, and what their error says.
REFUSED = {joined.build_nation_dimension: "table customer has a row with a null key"}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, dataset, job, sql):
    folder = data_dir / dataset
    if dataset == "odd" and job in REFUSED:
        with pytest.raises(PySparkException, match=REFUSED[job]):
            job(spark, str(folder)).collect()
        return
    assert normalised(spark_rows(job(spark, str(folder)))) == normalised(duckdb_rows(folder, sql))
