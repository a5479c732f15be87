"""Text rules for logged questions: white-space stripping and the two intent routers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from careflow.functions.rules import ladder

# Unicode white space as Python's str.strip() removes it; the byte-order mark is not white space.
WHITE_SPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029"
    "\\u202F\\u205F\\u3000]"
)


def strip_white_space(text: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs and no-break spaces included)."""
    return F.regexp_replace(text, f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def question_key(text: Column) -> Column:
    """A question as it counts for comparison: small letters, single spaces, none at the ends. A byte-order mark,
    accents and punctuation stay."""
    return F.btrim(F.regexp_replace(F.lower(text), f"{WHITE_SPACE_CLASS}+", " "), F.lit(" "))


# Intent patterns of the cohort analytics app, in priority order.  Search is unanchored.
REGEX_INTENTS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("average_score", ("average.*meld.*score", "mean.*meld.*score", "calculate.*average.*meld")),
    ("high_risk_patients", ("high.*risk.*patients", "patients.*with.*high.*risk",
                            "how.*many.*high.*risk", "count.*high.*risk")),
    ("score_distribution", ("score.*distribution", "meld.*score.*range",
                            "what.*is.*the.*range.*of.*scores")),
    ("risk_breakdown", ("risk.*breakdown", "risk.*categories", "how.*many.*in.*each.*risk",
                        "breakdown.*by.*risk")),
    ("statistics", ("statistics", "statistical.*summary")),
    ("trend_analysis", ("trend.*analysis", "score.*trends", "how.*are.*scores.*changing",
                        "time.*series.*analysis")),
)
REGEX_FALLBACK_INTENT = "general"

# Chart kind shown with each intent's answer.
CHART_KINDS = {
    "average_score": "metric",
    "high_risk_patients": "metric",
    "score_distribution": "histogram",
    "risk_breakdown": "pie_chart",
    "statistics": "table",
    "trend_analysis": "line_chart",
    "general": "info",
}


def intent_by_regex(question: Column) -> Column:
    """First intent whose pattern occurs in the lower-cased, stripped question, else general.

    `(?d)` makes '.' stop only at a line feed, as in the app's Python regular expressions.
    """
    text = strip_white_space(F.lower(question))
    branches = []
    for intent, patterns in REGEX_INTENTS:
        rx = "(?d)(" + ")|(".join(patterns) + ")"
        branches.append((F.coalesce(text.rlike(rx), F.lit(False)), intent))
    return ladder(branches, REGEX_FALLBACK_INTENT)


# The assistant's keyword intents: substrings tested in order on the lower-cased question.
KEYWORD_INTENTS: tuple[tuple[tuple[str, ...], str], ...] = (
    (("average", "mean"), "data_query"),
    (("trend", "change"), "trend_analysis"),
    (("find", "search"), "patient_search"),
    (("calculate", "meld"), "meld_score"),
    (("risk", "highest"), "risk_assessment"),
)
KEYWORD_FALLBACK_INTENT = "data_query"


def _contains_any(text: Column, words: tuple[str, ...]) -> Column:
    cond = None
    for w in words:
        c = text.contains(w)
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))


def intent_by_keyword(question: Column) -> Column:
    """Five-way keyword intent; substrings match inside words."""
    text = F.lower(question)
    return ladder([(_contains_any(text, words), intent) for words, intent in KEYWORD_INTENTS],
                  KEYWORD_FALLBACK_INTENT)


# Measure routing of the assistant: substring tests in order on the lower-cased question.
MEASURE_ROUTES = ("mean_score", "patient_rows", "score_rows", "high_rows", "trailing_30")


def measure_by_keyword(question: Column) -> Column:
    """Route a question to a reporting-model measure name."""
    text = F.lower(question)

    def has(word: str) -> Column:
        return F.coalesce(text.contains(word), F.lit(False))

    return ladder([
        (has("average"), "mean_score"),
        (has("count") & has("patient"), "patient_rows"),
        (has("count"), "score_rows"),
        (has("high risk"), "high_rows"),
        (has("trend"), "trailing_30"),
    ], "score_rows")
