"""Cutting result pages into rows, cells and winners with Spark string functions.

The markers below are the markup of the results site the crawler reads.  They
are gathered in a :class:`Layout`, so the same jobs can run on other markup.
White space inside the markers is significant.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    # A cell that opens with a link: sport links on seed pages, discipline links on sport pages.
    link_cell: str = '<td align="left" ><a href="'
    # Seed-page links to the season index pages, which are not sports.
    season_links: tuple[str, ...] = ('/olympics/summer/">S', '/olympics/winter/">W')
    # Sport-page links worth following: those under the sports section.
    discipline_prefix: str = "/olympics/sports/"
    # Result tables: row opener (two spaces before class), row end, first cell of a result row.
    row_open: str = '<tr valign="top"  class="">'
    row_close: str = "</tr>"
    result_row_start: str = '<td align="right" ><a href="/olympics'
    # Medal cells, the start of each winner inside a cell and the end of an athlete link.
    medal_cell: str = '<td align="left"'
    winner_start: str = ' title="'
    athlete_link_end: str = 'html">'
    # Number of characters kept of a seed-page link.
    sport_href_length: int = 20


DEFAULT_LAYOUT = Layout()

# Result-row link: /olympics/<season>/<year>/<code>/<slug>.html
EVENT_HREF = r"^/olympics/([^/]+)/([0-9]+)/([^/]+)/([^/]+)\.html$"


def quote(marker: str) -> str:
    """A regex matching ``marker`` literally (Spark's split takes a regex)."""
    return "\\Q" + marker.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def split_on(text: Column, marker: str) -> Column:
    """Split at every exact occurrence of ``marker``, keeping empty pieces."""
    return F.split(text, quote(marker), -1)


def after_first(text: Column, marker: str) -> Column:
    """Pieces after the first occurrence of ``marker`` (the text before it dropped)."""
    return F.filter(split_on(text, marker), lambda _x, i: i > 0)


def text_before(text: Column, marker: str) -> Column:
    """The text before the first ``marker``, or all of it when absent."""
    return F.substring_index(text, marker, 1)


def drop_last_char(text: Column) -> Column:
    return F.left(text, F.greatest(F.length(text) - 1, F.lit(0)))


def starts_after_space(text: Column, prefix: str) -> Column:
    """``text`` begins with ``prefix`` once leading white space is skipped."""
    return text.rlike("^\\s*" + quote(prefix))


def winner_struct(piece: Column, layout: Layout = DEFAULT_LAYOUT) -> Column:
    """One winner from the text that follows a ``title="``.

    The nation is the text up to the next quote.  The name is the text of the
    first athlete link (after ``html">``), or else, for a team, the text after
    the second ``>``; either ends at the next ``<``.
    """
    nation = text_before(piece, '"')
    link_at = F.instr(piece, layout.athlete_link_end)
    athlete = text_before(
        F.substring(piece, link_at + F.lit(len(layout.athlete_link_end)), F.lit(1 << 30)), "<"
    )
    # Only the markup's own two '>' are skipped; a name may hold more.
    after_tags = F.substring(piece, F.length(F.substring_index(piece, ">", 2)) + 2, F.lit(1 << 30))
    team = F.when(F.size(F.split(piece, ">", 3)) == 3, text_before(after_tags, "<"))
    medalist = F.when(link_at > 0, athlete).otherwise(team)
    return F.struct(medalist.alias("medalist"), nation.alias("nation"))


def linked_winner(piece: Column, layout: Layout = DEFAULT_LAYOUT) -> Column:
    """A winner as in :func:`winner_struct` with ``link``, the athlete link's target; null for a team."""
    end = layout.athlete_link_end
    target = F.concat(text_before(piece, end), F.lit(end[: end.index('"')]))
    link = F.when(F.instr(piece, end) > 0, F.substring_index(target, 'href="', -1))
    return winner_struct(piece, layout).withField("link", link)


def cell_winners(cell: Column, layout: Layout = DEFAULT_LAYOUT, winner: Callable[..., Column] = winner_struct) -> Column:
    """The winners of one medal cell, in page order; an empty cell gives []."""
    return F.transform(after_first(cell, layout.winner_start), lambda w: winner(w, layout))


def join_slot(winners: Column, field: str, sep: str = "; ") -> Column:
    """A slot as text: the winners' field joined with ``sep``; no winner gives null."""
    return F.when(F.size(winners) > 0, F.array_join(F.transform(winners, lambda x: x[field]), sep))
