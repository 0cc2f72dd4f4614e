"""What the plan of a DataFrame says about the work it takes."""

import re

from pyspark.sql import DataFrame


def shuffles_of(df: DataFrame, column: str = r"\w+") -> int:
    """How many shuffles carry ``column`` as it is, rather than an aggregate of it; by
    default all shuffles."""
    session = df.sparkSession
    plan = session._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return len(re.findall(rf"\) Exchange\nInput \[\d+\]: \[[^\n]*\b{column}#", plan))
