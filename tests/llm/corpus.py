"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import executed_plan, make_df

_FUNCTION_WORDS = "the of and to in is that it for was".split()
_SYLLABLES = "th er on an re he in ed nd ha at en es or nt ea ti st ing ble".split()


def generate_text(
    seed: int, n_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate synthetic text. Different seeds produce unrelated texts.

    With the default syllables, about a third of the words are English function words.
    """
    rng = Random(seed)

    def generate_word() -> str:
        if syllables is _SYLLABLES and rng.random() < 0.33:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(n_words))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with `doc_id` and `text` columns."""
    return make_df(spark, list(rows), "doc_id BIGINT, text STRING")


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with `doc_id` and `label` columns."""
    return make_df(spark, list(rows), "doc_id BIGINT, label INT")


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    names = (
        "row",
        "doc_key",
        "text_key",
        "words",
        "score",
        "count",
        "label",
        "a.b",
        *extra_names,
    )
    return df.withColumns({name: lit("mine") for name in names})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by `key`, asserting that the key is unique."""
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan contains no Python operators."""
    plan = executed_plan(df)
    assert not [
        operator for operator in ("Python", "Pandas", "InArrow") if operator in plan
    ]
