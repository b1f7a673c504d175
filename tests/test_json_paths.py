"""Test JSON path counting. The malformed inputs are synthetic test data."""

import json
import re
from collections import Counter

import pyarrow as pa

from priceloom.operators.json_paths import count_paths
from tests.support import recorded_plans, values

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
}
VALID_JSON_OBJECTS = [
    "{}",
    ' {"a": [], "b": {}, "": null, "c": [[1, 2.5e999], ["1", "{}", null, true]]}\n',
    '{"a": {"gone": 1}, "b": {"k": 1, "k": "last"}, "\\u0061": [123456789012345678901234567890]}',
    '{"a.b": 1, "a": {"b": 2}, "A": false, "ключ": "🙂"}',
    '{"d":' * 16 + '[0, {"end": {}}]' + "}" * 16,
    '{"d.d.d.d.d.d.d.d": 1, "d":' + '{"d":' * 7 + "2" + "}" * 8,
]
INVALID_JSON_OBJECTS = [
    None,
    "",
    "[{}]",
    '"{}"',
    "null",
    "{} {}",
    "{},{}",
    "{}]",
    '{"a":NaN}',
    "{'a':1}",
    "{",
]


def walk_json(value, path="$"):
    yield path, JSON_TYPE_NAMES.get(type(value), "null")
    if isinstance(value, dict):
        for key, child in value.items():
            yield from walk_json(child, f"{path}.{key}")
    elif isinstance(value, list):
        for item in value:
            yield from walk_json(item, f"{path}[]")


def test_path_counts_match_recursive_traversal_without_python_udfs(spark):
    texts = VALID_JSON_OBJECTS + INVALID_JSON_OBJECTS
    df = spark.createDataFrame(pa.table({"id": range(len(texts)), "body": texts}))
    expected = Counter(
        (row_id, *path_and_type)
        for row_id, text in enumerate(VALID_JSON_OBJECTS)
        for path_and_type in walk_json(json.loads(text, parse_int=float))
    )
    with recorded_plans() as plans:
        counts_df = count_paths(df, "body")
    assert values(counts_df) == sorted((*key, count) for key, count in expected.items())
    assert plans and not re.search("Python|Arrow|Pandas|NestedLoop", "".join(plans))
    assert counts_df.sparkSession is spark
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_supports_session_with_application_level_configs(spark):
    session = spark.newSession()
    conf_key = "spark.cleaner.referenceTracking.cleanCheckpoints"
    session._jsparkSession.sessionState().conf().setConfString(conf_key, "true")
    df = session.sql("SELECT 1 AS id, '{}' AS text")
    assert values(count_paths(df, "text")) == [(1, "$", "object", 1)]
