"""Read result tables whose markup is unknown, by learning from pages with known awards.

A page is seen as a tree of tags. A *record* is the part that belongs to one link to an
event edition. Inside it, the tags around a value tell its role (athlete or team, nation),
and the position of one of its outer tags tells the medal. Both are learned by counting
how often each goes with the awards that are known, per group of pages with one layout.

Only the paths of event links are taken for granted, as sites keep those when they change
their looks. Pages are parsed in tasks, one at a time; the learned rules are one small row
per group. They go to the pages, as a group can hold far more pages than fit into a task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medalgrid.functions.markup import EVENT_HREF
from medalgrid.operators.extract import SLOTS, with_sport_name
from medalgrid.session import broadcast_if_small, cut_lineage

_PIECE = re.compile(r"""<(/?)([A-Za-z][\w-]*)((?:[^<>"]|"[^"]*")*)>|([^<]+)""")
_ATTRIBUTE = re.compile(r'([\w-]+)\s*=\s*"([^"]*)"')
_EVENT = re.compile(EVENT_HREF)
#: Tags that never hold anything, by the HTML standard.
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

#: How many outer tags may be needed to tell the medal, at most.
DEPTH = 4

FIELDS = "array<struct<tags: string, places: array<string>, value: string>>"
RECORDS = f"group bigint, page_key string, row_pos int, href string, nodes array<string>, fields {FIELDS}"


def page_values(html: str) -> Iterator[tuple[tuple, str, str | None]]:
    """Every tag, attribute value and text as (path, kind, value).

    ``path`` has (name, number among its siblings) of each tag from the outside in; a
    tag's name includes its class. ``kind`` is '' for the tag itself.
    """
    open_tags, numbers = [], [0]
    for closing, name, attributes, text in _PIECE.findall(html):
        if text:
            if text.strip():
                yield tuple(open_tags), "#text", text
        elif closing:
            depth = next((i for i in range(len(open_tags), 0, -1) if open_tags[i - 1][0].split(".")[0] == name), None)
            if depth:
                del open_tags[depth - 1:], numbers[depth:]
        else:
            found = _ATTRIBUTE.findall(attributes)
            style = dict(found).get("class", "")
            open_tags.append((f"{name}.{style}" if style else name, numbers[-1]))
            numbers[-1] += 1
            numbers.append(0)
            yield tuple(open_tags), "", None
            for key, value in found:
                yield tuple(open_tags), "@" + key, value
            if name.lower() in VOID_TAGS or attributes.endswith("/"):
                open_tags.pop()
                numbers.pop()


def _names(path: tuple) -> str:
    return "/".join(name for name, _ in path)


def record_paths(html: str) -> list[str]:
    """For each event link, the tag names down to the outermost tag that holds no other one."""
    links = [path for path, kind, value in page_values(html) if kind == "@href" and _EVENT.match(value)]
    held = Counter(path[:n] for path in links for n in range(len(path) + 1))
    outermost = (next((path[:n] for n in range(len(path) + 1) if held[path[:n]] == 1), None) for path in links)
    return [_names(path) for path in outermost if path]


def page_records(html: str, record: str) -> list[tuple[str, list, list]]:
    """Event link, numbered tags and values of every record, a tag at the path ``record``."""
    depth, found = record.count("/") + 1, {}
    for path, kind, value in page_values(html):
        if len(path) >= depth and _names(path[:depth]) == record:
            link, nodes, fields = found.setdefault(path[:depth], ([], [], []))
            inside = path[depth:]
            numbered = [f"{name}:{number}" for name, number in inside]
            if not kind:
                nodes.append("/".join(numbered))
                continue
            if kind == "@href" and _EVENT.match(value):
                link.append(value)
            tags = f"{_names(inside)}/{kind}"
            fields.append((tags, [tags] + ["/".join(numbered[:n]) for n in range(1, min(len(inside), DEPTH) + 1)], value))
    return [(link[0], nodes, fields) for link, nodes, fields in found.values() if link]


def _record_votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        votes = [(group, path) for group, html in zip(batch["group"], batch["html"]) for path in record_paths(html)]
        yield pd.DataFrame(votes, columns=["group", "record"])


def _read_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["group", "page_key", "row_pos", "href", "nodes", "fields"]
    for batch in batches:
        for page in batch.itertuples(index=False):
            rows = enumerate(page_records(page.html, page.record), 1)
            yield pd.DataFrame([(page.group, page.page_key, n, *row) for n, row in rows], columns=columns)


def _mode(counts: DataFrame, keys: list[str]) -> DataFrame:
    """The row with the largest ``n`` of each key."""
    best = Window.partitionBy(*keys).orderBy(F.desc("n"), *[c for c in counts.columns if c not in (*keys, "n")])
    return counts.withColumn("_at", F.row_number().over(best)).where("_at = 1").drop("_at")


def record_rule(examples: DataFrame) -> DataFrame:
    """Per group, the ``record`` path that most event links of the examples speak for."""
    votes = examples.select("group", "html").mapInPandas(_record_votes, "group bigint, record string")
    return _mode(votes.groupBy("group", "record").agg(F.count("*").alias("n")), ["group"]).drop("n")


def read_records(pages: DataFrame, records: DataFrame) -> DataFrame:
    """The records of ``pages`` (``group``, ``page_key``, ``html``) with the edition they link to."""
    found = pages.join(broadcast_if_small(records), "group").select("group", "page_key", "html", "record").mapInPandas(_read_records, RECORDS)
    key = {name: F.regexp_extract("href", EVENT_HREF, at) for name, at in (("Year", 2), ("code", 3), ("Discipline", 4))}
    return found.withColumns(key | {"Year": key["Year"].try_cast("int")})


def learn_layouts(records: DataFrame, awards: DataFrame, agreement: float = 0.9) -> DataFrame:
    """One row of rules per group, from the records of pages whose ``awards`` are known.

    ``roles`` gives the role of a value by the tags around it, if at least half of such
    values in medal columns have it. ``medals`` gives the place by the first ``level`` numbered tags, or by
    tag names alone at level 0; the lowest level that explains nearly as much as the best
    one is taken, as it also fits ties and cells that no example shows. ``needed`` lists
    the tags that a record must have to count as a result.
    """
    edition = ["page_key", "Year", "Discipline"]
    values = records.join(awards.select(*edition).distinct(), edition, "left_semi").select(*edition, "group", "row_pos", F.posexplode("fields").alias("at", "field"))
    values = values.select(*edition, "group", "row_pos", "at", "field.*")
    known = awards.select(*edition, F.explode(F.array(*[
        F.struct(F.lit(role).alias("role"), F.col(role).alias("value"), "place") for role in ("medalist", "nation")
    ])).alias("known")).select(*edition, "known.*").distinct()
    matched = cut_lineage(values.join(known, [*edition, "value"]))

    one_each = matched.select("group", "tags", "role", "page_key", "row_pos", "at").distinct()
    likely = cut_lineage(_mode(one_each.groupBy("group", "tags", "role").agg(F.count("*").alias("n")), ["group", "tags"]))

    levels = matched.join(broadcast_if_small(likely), ["group", "tags", "role"]).select("group", "place", F.posexplode("places").alias("level", "node"))
    nodes = cut_lineage(_mode(levels.groupBy("group", "level", "node", "place").agg(F.count("*").alias("n")), ["group", "level", "node"]))
    explained = nodes.groupBy("group", "level").agg(F.sum("n").alias("n"), F.max("n").alias("usual"))
    most = explained.groupBy("group").agg(F.max("n").alias("most"))
    level = explained.join(most, "group").where(F.col("n") >= agreement * F.col("most")).groupBy("group").agg(F.min_by(F.struct("level", "usual"), "level").alias("best"))
    medals = cut_lineage(nodes.join(level.select("group", "best.*"), ["group", "level"]))

    # Other columns may hold values in the same tags, such as the year's link; they don't speak against a role.
    placed = values.join(broadcast_if_small(medals.select("group", "level", "node")), "group").where(F.get("places", F.col("level")) == F.col("node"))
    roles = placed.groupBy("group", "tags").agg(F.count("*").alias("all")).join(likely, ["group", "tags"]).where("2 * n >= all")

    pairs = lambda a, b: F.map_from_entries(F.collect_list(F.struct(a, b)))
    common = F.collect_list(F.when((F.col("level") > 0) & (F.col("n") >= (1 - agreement) * F.col("usual")), F.col("node")))
    medal_rules = medals.groupBy("group", "level").agg(pairs("node", "place").alias("medals"), common.alias("needed"))
    return medal_rules.join(roles.groupBy("group").agg(pairs("tags", "role").alias("roles")), "group")


def read_podiums(records: DataFrame, rules: DataFrame, sports: DataFrame) -> DataFrame:
    """Podium rows of ``records`` by the rules of their group; unknown sports are left out."""
    ruled = with_sport_name(records.join(broadcast_if_small(rules), "group"), sports).where(F.col("Sport").isNotNull())
    whole = ruled.where(F.size(F.array_except("needed", "nodes")) == 0)

    def winners(place: int):
        def named(role: str):
            fits = lambda f: (F.col("roles")[f["tags"]] == role) & (F.col("medals")[F.get(f["places"], F.col("level"))] == place)
            return F.transform(F.filter("fields", fits), lambda f: f["value"])

        return F.zip_with(named("medalist"), named("nation"), lambda m, n: F.struct(m.alias("medalist"), n.alias("nation")))

    return whole.select("page_key", "row_pos", "Year", "Sport", "Discipline", *[winners(p).alias(s) for p, s in enumerate(SLOTS, 1)])
