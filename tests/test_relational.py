"""Relational jobs against their reference SQL, on the small tables and on the odd tables."""

from __future__ import annotations

import pytest

from adplan.plans import history, keywords, reach, related, requests, spelling
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    (keywords.first_tab_field, keywords.FIRST_TAB_FIELD_SQL),
    (keywords.blank_non_ascii, keywords.BLANK_NON_ASCII_SQL),
    (keywords.blank_punctuation, keywords.BLANK_PUNCTUATION_SQL),
    (keywords.blank_punctuation_keep_dots, keywords.BLANK_PUNCTUATION_KEEP_DOTS_SQL),
    (keywords.lower_trim, keywords.LOWER_TRIM_SQL),
    (keywords.normalize_keywords, keywords.NORMALIZE_KEYWORDS_SQL),
    (history.explode_keywords, history.EXPLODE_KEYWORDS_SQL),
    (history.explode_segments, history.EXPLODE_SEGMENTS_SQL),
    (history.filter_category, history.FILTER_CATEGORY_SQL),
    (history.interactions_line_item_keyword, history.INTERACTIONS_LINE_ITEM_KEYWORD_SQL),
    (history.interactions_advertiser_keyword, history.INTERACTIONS_ADVERTISER_KEYWORD_SQL),
    (history.interactions_line_item_segment, history.INTERACTIONS_LINE_ITEM_SEGMENT_SQL),
    (history.interactions_advertiser_segment, history.INTERACTIONS_ADVERTISER_SEGMENT_SQL),
    (history.known_values, history.KNOWN_VALUES_SQL),
    (history.existing_tactics, history.EXISTING_TACTICS_SQL),
    (history.load_keyword_history, history.LOAD_KEYWORD_HISTORY_SQL),
    (history.load_segment_history, history.LOAD_SEGMENT_HISTORY_SQL),
    (history.upsert_line_item_keywords, history.UPSERT_LINE_ITEM_KEYWORDS_SQL),
    (history.upsert_line_item_segments, history.UPSERT_LINE_ITEM_SEGMENTS_SQL),
    (reach.reach_in_history, reach.REACH_IN_HISTORY_SQL),
    (reach.keyword_reach, reach.KEYWORD_REACH_SQL),
    (reach.segment_reach, reach.SEGMENT_REACH_SQL),
    (reach.load_reach, reach.LOAD_REACH_SQL),
    (reach.tactics_without_reach, reach.TACTICS_WITHOUT_REACH_SQL),
    (requests.load_plan_requests, requests.LOAD_PLAN_REQUESTS_SQL),
    (requests.route_requests, requests.ROUTE_REQUESTS_SQL),
    (requests.keyword_plan_cold, requests.KEYWORD_PLAN_COLD_SQL),
    (requests.keyword_plan_warm, requests.KEYWORD_PLAN_WARM_SQL),
    (requests.segment_plan_cold, requests.SEGMENT_PLAN_COLD_SQL),
    (requests.segment_plan_warm, requests.SEGMENT_PLAN_WARM_SQL),
    (requests.goal_attainment, requests.GOAL_ATTAINMENT_SQL),
    (requests.segment_goal_attainment, requests.SEGMENT_GOAL_ATTAINMENT_SQL),
    (requests.request_route_summary, requests.REQUEST_ROUTE_SUMMARY_SQL),
    (related.related_tactics, related.RELATED_TACTICS_SQL),
    (spelling.correct_keywords, spelling.CORRECT_KEYWORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
