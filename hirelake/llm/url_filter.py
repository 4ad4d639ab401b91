"""URL filtering with allow/block rules and a domain blocklist, without joining the pages to either."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.cascade import build_cascade
from hirelake.llm.corpus import let, null_to_empty
from hirelake.sources.scratch import materialize

_HOST_AND_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LISTED = "listed"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return _ascii_lower(F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, blocked_domains: DataFrame
) -> DataFrame:
    """Evaluate each page's ``url`` and add ``host``, ``path``, ``rule``, ``verdict`` and ``listed_domain``.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest rule takes precedence, with ties
    going to the longer host, then to block. If no rule matches, a URL is blocked if its host or a
    parent domain is a ``host`` in ``blocked_domains``, and allowed otherwise.

    Rules and domains are stored in one Bloom filter cascade. Its universe is every key that any page
    could match, so lookups are exact. The pages are only scanned, unless the cascade is too large
    to broadcast.

    A URL that is null or has no ``://`` has an empty host and path and is allowed. Entries without a
    host are ignored, and a null path is treated as empty. Duplicate rows are preserved, and existing
    columns with the output names are overwritten.
    """
    domains = blocked_domains.select(
        F.lit(_LISTED).alias("verdict"), "host", F.lit("").alias("path")
    )
    entries = rules.select(
        "verdict", "host", null_to_empty("path").alias("path")
    ).union(domains)
    entries = materialize(
        entries.withColumn("host", _ascii_lower(F.col("host"))).filter("host != ''")
    )
    # Each page needs one lookup key per distinct entry shape: (verdict, host label count, path length).
    shapes = (
        entries.select("verdict", F.size(F.split("host", r"\.")), F.length("path"))
        .distinct()
        .collect()
    )
    if invalid_verdicts := {shape[0] for shape in shapes} - {"allow", "block", _LISTED}:
        raise ValueError(
            f"a rule's verdict must be allow or block, not {invalid_verdicts.pop()!r}"
        )

    pages = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    candidates = _candidate_entries(shapes)
    keys = F.transform(candidates, _lookup_key)
    cascade = build_cascade(
        entries.select(_lookup_key(F.struct("*"))), pages.select(F.explode(keys))
    )

    def rank_match(entry: Column, is_match: Column) -> Column:
        name = F.concat(entry["host"], entry["path"])
        rank = F.array(F.length(name), F.length(entry["host"]))
        return F.when(
            is_match,
            F.struct(rank, entry["verdict"].alias("verdict"), name.alias("name")),
        )

    # The "rule" column holds all matching entries until the final projection.
    pages = cascade.flag(pages, keys, "rule").withColumn(
        "rule", F.zip_with(candidates, "rule", rank_match)
    )
    best_rule = F.array_max(F.filter("rule", lambda entry: entry["verdict"] != _LISTED))
    best_domain = F.array_max(
        F.filter("rule", lambda entry: entry["verdict"] == _LISTED)
    )
    verdict = F.coalesce(
        best_rule["verdict"], F.when(best_domain.isNull(), "allow").otherwise("block")
    )
    return pages.withColumns(
        {
            "rule": best_rule["name"],
            "verdict": verdict,
            "listed_domain": best_domain["name"],
        }
    )


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _lookup_key(entry: Column) -> Column:
    return F.concat_ws("?", entry["verdict"], entry["host"], entry["path"])


def _candidate_entries(shapes: list[tuple[str, int, int]]) -> Column:
    """Build the entries of the given shapes that would match a page's ``host`` and ``path``."""
    shapes_json = json.dumps(
        [dict(zip(("verdict", "labels", "length"), shape)) for shape in shapes]
    )
    shapes_array = F.from_json(
        F.lit(shapes_json), "array<struct<verdict:string, labels:int, length:int>>"
    )

    def build_entries(labels: Column) -> Column:
        def build_entry(shape: Column) -> Column:
            host = F.array_join(F.slice(labels, -shape["labels"], shape["labels"]), ".")
            path = F.left("path", shape["length"])
            return F.struct(
                shape["verdict"].alias("verdict"),
                host.alias("host"),
                path.alias("path"),
            )

        applicable = F.filter(
            shapes_array,
            lambda s: (s["labels"] <= F.size(labels))
            & (s["length"] <= F.length("path")),
        )
        return F.transform(applicable, build_entry)

    return let(F.split("host", r"\."), build_entries)
