"""Read-only SQL queries against a stored crop database."""

from __future__ import annotations

import re

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from tilth.operators.shortlists import CROP_COLUMN_BY_VIEW
from tilth.sources.storage import exists

# Matches nodes in a JSON-serialized query plan that execute a script or a Java method.
_CODE_EXECUTION_PATTERN = re.compile(
    r'"class":"[\w.]+\.(ScriptTransformation|CallMethodViaReflection|TryReflect)"'
)


def _is_committed(spark: SparkSession, path: str) -> bool:
    return exists(spark, path) and not exists(spark, f"{path}/_temporary")


def query_database(spark: SparkSession, location: str, sql: str) -> DataFrame:
    """Run ``sql`` against the currently stored ``crops`` and ``crop_requirements`` tables in an isolated session.

    Anything other than a single query is rejected before execution, as is a query that calls a script or Java method.
    """
    if missing_tables := [
        name
        for name in CROP_COLUMN_BY_VIEW
        if not _is_committed(spark, f"{location}/{name}")
    ]:
        raise FileNotFoundError(
            f"{location} holds no crop database: it lacks {' and '.join(missing_tables)}."
        )
    session = spark.newSession()
    try:
        session._jsparkSession.sessionState().sqlParser().parseQuery(
            sql.rstrip("; \t\r\n")
        )
    except ParseException as exc:
        raise ValueError(
            f"The crop database answers only queries. {exc.getMessage().strip()}"
        ) from None
    for name in CROP_COLUMN_BY_VIEW:
        session.read.parquet(f"{location}/{name}").createTempView(name)
    result_df = session.sql(sql)
    if _CODE_EXECUTION_PATTERN.search(
        result_df._jdf.queryExecution().analyzed().toJSON()
    ):
        raise ValueError(
            "The crop database answers only queries that call no script or Java method."
        )
    return result_df
