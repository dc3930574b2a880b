"""Normalize the case, surrounding spaces and Unicode form of names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(column: str) -> Column:
    """Normalize a name to Unicode NFC, then trim and lowercase it.

    Spark SQL has no Unicode normalization function, so this calls the ICU library bundled with Spark.
    """
    nfc_expr = f"java_method('com.ibm.icu.text.Normalizer', 'compose', {column}, false)"
    return F.expr(f"if({column} IS NULL, NULL, lower(trim({nfc_expr})))")
