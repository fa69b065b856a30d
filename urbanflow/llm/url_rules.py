"""Allow and block rules for urls, looked up in a trie over reversed host
labels and then path segments.

A rule is written ``host/path``: it fits its host and every subdomain, if the
url's path starts with the rule's path. Among fitting rules the one with most
host labels wins, then the one with the longest path, whatever they say.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MAX_RULE_BYTES = 64 << 20


class RuleTrie:
    """Rules by host label from the right; each host node holds a second trie
    by whole path segment, whose nodes keep the rules that end inside the next
    segment by that ending."""

    def __init__(self, rules: Sequence[tuple[str, str]]):
        self.root: dict = {}
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.translate(str.maketrans(UPPER, LOWER)).split(".")) if host else ():
                node = node.setdefault(label, {})
            if not slash:
                node.setdefault(None, {}).setdefault("any", (rule, verdict))
                continue
            *whole, ending = path.split("/")
            place = node.setdefault(None, {}).setdefault("paths", ({}, {}))
            for segment in whole:
                place = place[0].setdefault(segment, ({}, {}))
            place[1].setdefault(ending, (rule, verdict))

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """The winning (rule, verdict), or None."""
        node, best = self.root, None
        labels = reversed(host.split("."))
        while node is not None:
            best = self._by_path(node.get(None), path) or best
            label = next(labels, None)
            node = None if label is None else node.get(label)
        return best

    @staticmethod
    def _by_path(rules: dict | None, path: str) -> tuple[str, str] | None:
        if not rules:
            return None
        best = rules.get("any")
        place = rules.get("paths") if path.startswith("/") else None
        for segment in path[1:].split("/"):
            if place is None:
                break
            deeper, endings = place
            fitting = [ending for ending in endings if segment.startswith(ending)]
            if fitting:
                best = endings[max(fitting, key=len)]
            place = deeper.get(segment)
        return best


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], otherwise: str = "allow", key: str = "page_id", url: str = "url"
) -> DataFrame:
    """One row per page: ``key``, ``host``, ``path``, ``rule``, ``verdict``.

    ``rules`` are (verdict, rule) pairs; of two equal rules the first counts.
    They reach the executors as one broadcast trie, so their text is held to
    ``MAX_RULE_BYTES``. A url that is null or has no ``://`` has an empty host
    and path, which no rule with a host fits. Pages without a fitting rule have a null
    ``rule`` and the verdict ``otherwise``. Repeated rows are judged each, an
    empty table gives an empty result, other columns are ignored.
    """
    size = sum(len(rule) for _, rule in rules)
    if size > MAX_RULE_BYTES:
        raise ValueError(f"the rules take {size} bytes; {MAX_RULE_BYTES} may be broadcast")
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))
    text = F.coalesce(F.col(url), F.lit(""))
    host = F.translate(F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(text, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)

    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        find = trie.value.find
        for hosts, paths in batches:
            found = [find(h, p) or (None, otherwise) for h, p in zip(hosts, paths)]
            yield pd.DataFrame(found, columns=["rule", "verdict"])

    judged = F.pandas_udf(judge, "rule string, verdict string", F.PandasUDFType.SCALAR_ITER)
    parts = pages.select(F.col(key).alias(key), host.alias("host"), path.alias("path"))
    return parts.withColumn("judged", judged("host", "path")).select(
        key, "host", "path", F.col("judged.rule").alias("rule"), F.col("judged.verdict").alias("verdict")
    )
