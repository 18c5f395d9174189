"""Built-in keyword lists and topics, and custom topic vocabularies loaded from a table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from fieldwatch.sources.tables import collect_config_rows, load

# Maps each topic name to its keywords. Topics are reported in mapping order.
Vocabulary = Mapping[str, Sequence[str]]

# Substrings that select documents for the AI subset.
AI_KEYWORDS = (
    "ai",
    "llm",
    "machine learning",
    "deep learning",
    "transformer",
    "multimodal",
)

# Substrings that select documents for the focus subset: evaluation, safety and agents.
FOCUS_KEYWORDS = (
    "evaluation",
    "eval",
    "benchmark",
    "benchmarking",
    "testing",
    "metric",
    "judge",
    "safety",
    "alignment",
    "robustness",
    "reliability",
    "hallucination",
    "guardrail",
    "monitoring",
    "agent",
    "agents",
    "multi-agent",
    "autonomous",
    "orchestration",
    "tool use",
)

# Keywords for each built-in topic, matched as whole words or phrases.
BUILT_IN_TOPICS: Vocabulary = {
    "llm_eval": (
        "evaluation",
        "benchmark",
        "judge model",
        "hallucination",
        "factuality",
        "rag evaluation",
        "retrieval evaluation",
        "robustness",
        "red teaming",
        "safety eval",
        "alignment eval",
        "automated eval",
    ),
    "ai_safety": (
        "ai safety",
        "alignment",
        "harmlessness",
        "oversight",
        "constitutional ai",
        "red teaming",
        "misuse",
        "deception",
        "control",
        "model safety",
        "risk",
        "governance",
    ),
    "agents": (
        "agent",
        "agents",
        "agentic",
        "tool use",
        "tool-use",
        "planning",
        "reasoning loop",
        "multi-agent",
        "autonomous workflow",
        "task execution",
        "web agent",
    ),
}


def build_vocabulary(terms: DataFrame) -> Vocabulary:
    """Build a vocabulary from `(term_id, topic, keyword)` rows, ordering topics by min `term_id`."""
    vocabulary: dict[str, list[str]] = {}
    for term in sorted(collect_config_rows(terms), key=lambda row: row.term_id):
        vocabulary.setdefault(term.topic, []).append(term.keyword)
    return vocabulary


def load_vocabulary(spark: SparkSession, tables_dir: str) -> Vocabulary:
    """Load the vocabulary from the `topic_terms` table in `tables_dir`."""
    return build_vocabulary(load(spark, tables_dir, "topic_terms"))


def get_distinct_keywords(vocabulary: Vocabulary) -> list[str]:
    """Return the distinct lowercased keywords across all topics, sorted."""
    return sorted(
        {keyword.lower() for keywords in vocabulary.values() for keyword in keywords}
    )
