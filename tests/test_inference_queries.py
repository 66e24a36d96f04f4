import pytest

from pairprep.queries import inference, inference_sql
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_tuples
from tests.support.plain_network import ReferenceNetwork

SQL_EQUIVALENTS = {
    inference.prompt_filter: inference_sql.REQUESTS_WITH_PROMPT,
    inference.frequent_prompts: inference_sql.FREQUENT_PROMPTS,
    inference.generate: inference_sql.GENERATED_ANSWERS,
    inference.resume_generation: inference_sql.COMPLETED_PREDICTIONS,
    inference.compare_answers: inference_sql.COMPARED_ANSWERS,
}


@pytest.mark.parametrize("query", SQL_EQUIVALENTS)
def test_query_matches_sql_equivalent(spark, data, query):
    assert_matches_sql(query(spark, data.path), data, SQL_EQUIVALENTS[query])


def test_beam_search_answers_match_full_vocabulary_reference(spark, data):
    rows = collect_tuples(inference.beam_search_answers(spark, data.path))
    requests = data.once_each("prompt_requests", "request_id")
    expected = [(row.request_id, row.input_text) for row in requests if row.input_text]
    assert_same_rows([row[:2] for row in rows], expected)
    answers = sorted({row[1:] for row in rows}, key=lambda row: (-len(row[0]), row))
    assert len(answers) == len({row[1] for row in rows})
    networks = [
        ReferenceNetwork.named(data, name) for name in ("fine_tuned", "original")
    ]
    for prompt, *actual in answers[:: len(answers) // 6 + 1]:
        assert actual == [network.beam_answer(prompt) for network in networks]
