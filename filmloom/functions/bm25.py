"""BM25 relevance scoring (Robertson and Zaragoza, 2009) with the standard parameters."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

K1 = 1.2
B = 0.75

# Scores equal to this many decimals count as ties, so summation order cannot affect the ranking.
SCORE_DECIMALS = 6


def idf(doc_freq: str = "df", doc_count: str = "units") -> Column:
    """Compute a term's inverse document frequency within a field. Always positive."""
    return expr(f"ln(1 + ({doc_count} - {doc_freq} + 0.5D) / ({doc_freq} + 0.5D))")


def tf_saturation(tf: str = "tf", dl: str = "dl", avgdl: str = "avgdl") -> Column:
    """Compute the saturated term frequency, normalised by document length ``dl``."""
    return expr(
        f"{K1 + 1}D * {tf} / ({tf} + {K1}D * ({1 - B}D + {B}D * {dl} / {avgdl}))"
    )


def score_desc(score: str) -> Column:
    """Return a descending sort expression on the rounded score."""
    return F.round(score, SCORE_DECIMALS).desc()
