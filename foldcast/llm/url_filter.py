"""URL allowlists and blocklists, matched with a trie of reversed host labels and path segments."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcast.llm.frames import Columns, annotate_texts, passthrough_columns, text_of
from foldcast.storage.scratch import materialize

# In ascending precedence; breaks ties between rules of the same length.
VERDICTS = ("allow", "block")

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"

# Sentinel trie keys for a host's path subtree and for the rules that end at a node. They are
# integers so they cannot collide with a host label or path segment.
_PATHS, _RULES = 0, 1


class UrlRule(NamedTuple):
    """A rule that matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def _rule_precedence(name: str, verdict: str) -> tuple[int, int, str]:
    return len(name), VERDICTS.index(verdict), name


def build_trie(rules: Iterable[UrlRule]) -> dict:
    """Build a trie of nested dicts, keyed by reversed host labels and then full path segments.

    The text after a rule's last slash is stored with the rule and prefix-matched against the
    URL's next segment.
    """
    trie: dict = {}
    for verdict, host, path in rules:
        if verdict not in VERDICTS or not host or path[:1] not in ("", "/"):
            raise ValueError(f"Not a valid rule: {verdict} {host} {path}")
        host = host.encode().lower().decode()
        *segments, prefix = path.split("/")
        node = trie
        for key in (*reversed(host.split(".")), _PATHS, *segments, _RULES):
            node = node.setdefault(key, {})
        node[prefix] = max(node.get(prefix, ()), _rule_precedence(host + path, verdict))
    return trie


def _find_matching_rules(
    trie: dict, host: str, path: str
) -> Iterator[tuple[int, int, str]]:
    segments, host_node = path.split("/"), trie
    for label in reversed(host.split(".")):
        if not (host_node := host_node.get(label)):
            return
        path_node = host_node.get(_PATHS)
        for segment in segments:
            if not path_node:
                break
            node_rules = path_node.get(_RULES, {})
            yield from (
                rule
                for prefix, rule in node_rules.items()
                if segment.startswith(prefix)
            )
            path_node = path_node.get(segment)


def _with_longest_match(parsed_df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    broadcast_trie = parsed_df.sparkSession.sparkContext.broadcast(build_trie(rules))

    def match_batch(locations: pa.Array) -> Columns:
        parts = (location.partition("/") for location in locations.to_pylist())
        matches_per_url = (
            _find_matching_rules(broadcast_trie.value, host, slash + rest)
            for host, slash, rest in parts
        )
        return {"found": [max(matches, default=None) for matches in matches_per_url]}

    match_schema = "found struct<length: int, verdict: int, name: string>"
    matched_df = annotate_texts(parsed_df, "location", match_schema, match_batch)
    return matched_df.withColumn("longest", F.greatest("longest", "found"))


def _normalize_host(host: Column) -> Column:
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    default: str = "allow",
    url_column: str = "url",
    bare_hosts: bool = False,
    rules_per_trie: int = 250_000,
) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` and its ``verdict``, without a shuffle.

    The host follows the first ``://`` and is ASCII-lowercased; ``bare_hosts`` also strips the
    userinfo, port and trailing dot. A rule's length is the combined length of its host and path,
    and block rules win ties. If no rule matches, ``rule`` is null and the verdict is ``default``.
    A URL that is null or has no ``://`` gets an empty host and path. Duplicate rows are kept and
    get the same verdict.

    Each broadcast trie holds at most ``rules_per_trie`` rules; longer lists take multiple passes.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}")
    host, path = (
        F.regexp_extract(text_of(url_column), _HOST_AND_PATH, group) for group in (1, 2)
    )
    host = F.translate(host, _UPPER_CASE, _UPPER_CASE.lower())
    parsed_df = pages.select(
        F.struct(
            *passthrough_columns(pages, ["host", "path", "rule", "verdict"])
        ).alias("page"),
        (_normalize_host(host) if bare_hosts else host).alias("host"),
        path.alias("path"),
    ).withColumns({"location": F.concat("host", "path"), "longest": F.lit(None)})
    parsed_df = _with_longest_match(parsed_df, rules[:rules_per_trie])
    for start in range(rules_per_trie, len(rules), rules_per_trie):
        parsed_df = _with_longest_match(
            materialize(parsed_df), rules[start : start + rules_per_trie]
        )
    verdict = F.coalesce(
        F.get(F.lit(list(VERDICTS)), "longest.verdict"), F.lit(default)
    )
    return parsed_df.select(
        "page.*",
        "host",
        "path",
        F.col("longest.name").alias("rule"),
        verdict.alias("verdict"),
    )
