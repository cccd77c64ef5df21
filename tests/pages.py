"""Made-up spell pages and fetch rows for tests (all content is invented)."""

import datetime

import pyarrow as pa

from grimoire import schemas

BASE = datetime.datetime(2026, 3, 10, 0, 0, 0)


def spell_page(name, level_text, components, resistance="no", description="Text.", mythic=False, links=()):
    anchors = "".join(f'<a href="{h}">l</a>' for h in links)
    extra = (
        f'<div class="heading"><p>Mythic {name}</p></div><div class="SPDesc"><p>More.</p></div>'
        if mythic
        else ""
    )
    return (
        '<html><body><div class="SpellDiv">'
        f'<div class="heading"><p>{name}</p></div>'
        f'<p class="SPDet"><b>School</b> evocation; <b>Level</b>{level_text}</p>'
        '<p class="SPDet"><b>Casting Time</b> 1 action</p>'
        f'<p class="SPDet"><b>Components</b>{components}</p>'
        f'<p class="SPDet"><b>Spell Resistance</b> {resistance}</p>'
        f'<div class="SPDesc"><p>{description}{anchors}</p></div>{extra}'
        "</div></body></html>"
    )


EMPTY_PAGE = '<html><body><div class="SpellDiv"></div></body></html>'
MALFORMED_PAGE = '<html><body><div class="SpellDiv"><div class="heading"><p>Half</p></div></div></body></html>'
ERROR_PAGE = "<html><body><h1>503</h1></body></html>"


def fetch(fetch_id, spell_id, hours, status=200, html=None, late_hours=0.0, worker="w1"):
    fetched = BASE + datetime.timedelta(hours=hours)
    received = fetched + datetime.timedelta(hours=late_hours, seconds=5)
    url = f"https://spelldb.example.net/spells/view?id={spell_id}"
    return (fetch_id, spell_id, url, fetched, received, status, worker, html)


def arrow_table(rows):
    cols = list(zip(*rows)) if rows else [[] for _ in schemas.SPELL_FETCHES.fields]
    types = [pa.int64(), pa.int64(), pa.string(), pa.timestamp("us", tz="UTC"),
             pa.timestamp("us", tz="UTC"), pa.int32(), pa.string(), pa.string()]
    arrays = [pa.array(list(c), type=t) for c, t in zip(cols, types)]
    return pa.Table.from_arrays(arrays, names=schemas.SPELL_FETCHES.fieldNames())


def arrival_batches():
    """Four arrival-ordered deliveries with a late row, repeats and failures."""
    fire = spell_page("Fire", " sorcerer/wizard 1", " V", "yes")
    fire2 = spell_page("Fire", " sorcerer/wizard 1", " V", "yes", description="Text. New paragraph.")
    ice = spell_page("Ice", " cleric 2", " V, S", mythic=True)
    bolt = spell_page("Bolt", " sorcerer/wizard 3", " V/DF", links=("https://spelldb.example.net/spells/view?id=1",))
    return [
        [fetch(1, 1, 0, html=fire), fetch(2, 2, 1, 503, ERROR_PAGE), fetch(3, 3, 1.5, html=bolt)],
        [fetch(4, 2, 2, html=ice), fetch(5, 4, 2.5, html=EMPTY_PAGE), fetch(1, 1, 0, html=fire)],
        [fetch(6, 5, 3, html=MALFORMED_PAGE), fetch(7, None, 3.2, 404, ERROR_PAGE),
         fetch(8, 1, 50, html=fire2), fetch(9, 1, 51, 503, None)],
        # fetch 10 was fetched 70 hours before the latest event, and 3 repeats.
        [fetch(10, 6, -20, html=spell_page("Late", " bard 4", " V"), late_hours=70),
         fetch(3, 3, 1.5, html=bolt), fetch(11, 2, 60, 503, ERROR_PAGE)]
        + [fetch(100 + i, 7, 52 + i * 0.01, 503, ERROR_PAGE) for i in range(12)],
    ]
