"""Every job whose result SQL can state is compared with DuckDB over the same tables."""

import pytest
from compare import assert_same_bag, duck
from conftest import data_dir

from grimoire.plans import blocks, crawl, links, navigation, pacing, records

CASES = [
    (records.find_spells_exact, records.FIND_SPELLS_EXACT_SQL),
    (records.find_spells_contains, records.FIND_SPELLS_CONTAINS_SQL),
    (records.find_spells_parametrized, records.FIND_SPELLS_PARAMETRIZED_SQL),
    (records.finder_mode_difference, records.FINDER_MODE_DIFFERENCE_SQL),
    (records.finder_match_counts, records.FINDER_MATCH_COUNTS_SQL),
    (records.export_records_json, records.EXPORT_RECORDS_JSON_SQL),
    (records.record_summary_line, records.RECORD_SUMMARY_LINE_SQL),
    (records.dedup_spell_records, records.DEDUP_SPELL_RECORDS_SQL),
    (records.spells_by_level, records.SPELLS_BY_LEVEL_SQL),
    (records.component_frequency, records.COMPONENT_FREQUENCY_SQL),
    (records.component_sets, records.COMPONENT_SETS_SQL),
    (records.description_word_frequency, records.DESCRIPTION_WORD_FREQUENCY_SQL),
    (records.description_search, records.DESCRIPTION_SEARCH_SQL),
    (records.longest_descriptions, records.LONGEST_DESCRIPTIONS_SQL),
    (records.resistance_rate_by_level, records.RESISTANCE_RATE_BY_LEVEL_SQL),
    (records.wizard_spell_catalog, records.WIZARD_SPELL_CATALOG_SQL),
    (records.duplicate_spell_names, records.DUPLICATE_SPELL_NAMES_SQL),
    (records.validate_spell_records, records.VALIDATE_SPELL_RECORDS_SQL),
    (blocks.class_flag, blocks.CLASS_FLAG_SQL),
    (blocks.class_level, blocks.CLASS_LEVEL_SQL),
    (blocks.resistance_flag, blocks.RESISTANCE_FLAG_SQL),
    (blocks.component_tokens, blocks.COMPONENT_TOKENS_SQL),
    (blocks.parse_spell_blocks, blocks.PARSE_SPELL_BLOCKS_SQL),
    (blocks.class_level_pairs, blocks.CLASS_LEVEL_PAIRS_SQL),
    (blocks.spells_per_class_level, blocks.SPELLS_PER_CLASS_LEVEL_SQL),
    (links.node_degrees, links.NODE_DEGREES_SQL),
    (links.dangling_pages, links.DANGLING_PAGES_SQL),
    (links.pages_without_inlinks, links.PAGES_WITHOUT_INLINKS_SQL),
    (links.undeclared_targets, links.UNDECLARED_TARGETS_SQL),
    (links.top_linked_targets, links.TOP_LINKED_TARGETS_SQL),
    (links.validate_link_graph, links.VALIDATE_LINK_GRAPH_SQL),
    (links.pagerank, links.PAGERANK_SQL),
    (links.pagerank_with_parameters, links.PAGERANK_WITH_PARAMETERS_SQL),
    (links.pagerank_trace, links.PAGERANK_TRACE_SQL),
    (links.top_ranked_pages, links.TOP_RANKED_PAGES_SQL),
    (crawl.duplicate_fetch_deliveries, crawl.DUPLICATE_FETCH_DELIVERIES_SQL),
    (crawl.late_fetch_rows, crawl.LATE_FETCH_ROWS_SQL),
    (crawl.fetch_status_daily, crawl.FETCH_STATUS_DAILY_SQL),
    (crawl.fetch_attempts_per_page, crawl.FETCH_ATTEMPTS_PER_PAGE_SQL),
    (crawl.refetch_queue, crawl.REFETCH_QUEUE_SQL),
    (crawl.worker_status_rates, crawl.WORKER_STATUS_RATES_SQL),
    (crawl.url_frontier, crawl.URL_FRONTIER_SQL),
    (crawl.crawl_resume_frontier, crawl.CRAWL_RESUME_FRONTIER_SQL),
    (blocks.finder_by_class, blocks.FINDER_BY_CLASS_SQL),
    (links.near_miss_links, links.NEAR_MISS_LINKS_SQL),
    (navigation.broken_links, navigation.BROKEN_LINKS_SQL),
    (pacing.throttling_by_request_rate, pacing.THROTTLING_BY_REQUEST_RATE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    tables_dir = data_dir(scale)
    got = job(spark, tables_dir)
    want = duck(tables_dir).sql(sql)
    assert got.columns == list(want.columns)
    assert_same_bag(got.collect(), want.fetchall(), job.__name__)
