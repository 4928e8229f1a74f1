"""Filter web addresses by allow and block rules held in a trie.

Rules are keyed by reversed host labels, then path segments, so one walk from the top-level
domain down meets every rule that can fit; the longest one decides.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (verdict, host and path): a rule covers the host and its subdomains below that path.
RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]

UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}
_address = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)


def host_and_path(url: str | None) -> tuple[str, str]:
    """What lies between the first ``://`` and the query; both empty if there is none."""
    found = _address.search(url or "")
    return (found[1].translate(UPPER_TO_LOWER), found[2]) if found else ("", "")


class RuleTrie:
    """Rules under host labels from the right, then under path segments."""

    def __init__(self, rules: list[tuple[str, str]]):
        self.root: dict = {}
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.split(".")):
                node = node.setdefault(("host", label), {})
            *segments, rest = (slash + path).split("/")
            for segment in segments:
                node = node.setdefault(("path", segment), {})
            # A path may end inside a segment; then it fits every segment that starts so.
            node.setdefault("ends", []).append((rest, rule, verdict))

    def longest(self, host: str, path: str) -> tuple[str, str] | None:
        """The rule of the most host labels, then the longest path, that fits."""
        best, node = None, self.root
        segments = path.split("/")
        for label in reversed(host.split(".")):
            node = node.get(("host", label))
            if node is None:
                break
            below, depth = node, 0
            while below is not None:
                fitting = [e for e in below.get("ends", ()) if "/".join(segments[depth:]).startswith(e[0])]
                if fitting:
                    best = max(fitting, key=lambda e: len(e[0]))[1:]
                # The last segment has no slash after it, so no rule segment ends there.
                below = below.get(("path", segments[depth])) if depth < len(segments) - 1 else None
                depth += 1
        return best


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]] = RULES, url: str = "url",
                default: str = "allow", output: str = "address") -> DataFrame:
    """Add a struct of ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    A null address, or one without ``://``, has empty host and path and gets the default. The
    trie is built once and broadcast; it grows with the rules, never with the pages.
    """
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    def judge(urls: pd.Series) -> pd.DataFrame:
        rows = []
        for value in urls:
            host, path = host_and_path(value)
            rule, verdict = trie.value.longest(host, path) or (None, default)
            rows.append((host, path, rule, verdict))
        return pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"], dtype=object)

    result = "host string, path string, rule string, verdict string"
    judged = F.pandas_udf(judge, result).asNondeterministic()
    return pages.withColumn(output, judged(F.col(url)))


def url_verdicts(pages: DataFrame) -> DataFrame:
    """The verdict on each page's address."""
    return filter_urls(pages.select("page_id", "url")).select("page_id", "address.*")
