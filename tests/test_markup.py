"""The HTML tree builder and the spell page rules, on small hand-written pages."""

from pages import spell_page

from grimoire.functions.markup import compile_selector, parse, select_text
from grimoire.functions.spellpage import FIELDS, labelled_values, read_detail_sheet, read_spell_page


def fields(html):
    return dict(zip(FIELDS, read_spell_page(html)))


# A spell page made up for the test, with entities, a script, a comment and
# an unclosed paragraph.
PAGE = (
    "<!DOCTYPE html><html><head><title>T</title>"
    "<script>var s = \"</p>\"; var n = 1 < 2;</script></head><body>"
    '<div class="SpellDiv">\n'
    '<div class="heading"><p>  Fire &amp; Ice </p></div>\n'
    '<p class="SPDet"><b>School</b> evocation; <b>Level</b> cleric 2, sorcerer/wizard 3</p>\n'
    '<p class="SPDet"><b>Casting Time</b> 1 action</p>\n'
    '<p class="SPDet"><b>Components</b> V, S, <i>M</i> (ash)</p>\n'
    '<p class="SPDet"><b>Saving Throw</b> none; <b>Spell Resistance</b> yes</p>\n'
    '<div class="SPDesc"><p>First <a href="/x?id=1">one</a><!-- c --><p>Second &lt;b&gt;'
    '<a href="https://e.example/y">two</a><a>none</a></div>\n'
    "</div></body></html>"
)


def test_ok_page_fields():
    f = fields(PAGE)
    assert f["status"] == "ok"
    assert f["name"] == "  Fire & Ice "
    assert f["level_text"] == " cleric 2, sorcerer/wizard 3"
    assert f["components_text"] == " V, S, "  # cut at inline markup
    assert f["label_1"] == "Level" and f["label_3"] == "Components"
    assert "Spell Resistance yes" in f["details_text"]
    # unclosed <p> closes at the next <p>; comments and scripts give no text
    assert f["description"] == "First oneSecond <b>twonone"
    assert f["links"] == ["/x?id=1", "https://e.example/y"]
    assert f["headings"] == ["  Fire & Ice "]


def test_empty_and_malformed_pages():
    assert fields(None)["status"] == "empty"
    assert fields("<html><body><h1>503</h1></body></html>")["status"] == "empty"
    assert fields('<div class="SpellDiv"><div class="heading"></div></div>')["status"] == "empty"
    heading_only = '<div class="SpellDiv"><div class="heading"><p>N</p></div></div>'
    assert fields(heading_only)["status"] == "malformed"
    text_heading = '<div class="SpellDiv"><div class="heading">N</div><p class="SPDet"><b>a</b><b>b</b><b>c</b><b>d</b></p></div>'
    assert fields(text_heading)["status"] == "malformed"


def test_detail_children_counted_across_lines():
    html = (
        '<div class="SpellDiv"><div class="heading"><p>N</p></div>'
        '<p class="SPDet"><b>School</b> x <b>Extra</b> y <b>Level</b> bard 1</p>'
        '<p class="SPDet"><b>Components</b> V</p></div>'
    )
    f = fields(html)
    assert f["status"] == "ok"
    assert f["label_1"] == "Extra" and f["level_text"] == " y "
    assert f["label_3"] == "Components" and f["components_text"] == " V"


def test_mythic_headings_and_descriptions_outside_block():
    html = (
        '<div class="SpellDiv"><div class="heading"><p>Bolt</p></div>'
        '<p class="SPDet"><b>S</b> a <b>Level</b> wizard 1 <b>C</b> c <b>Components</b> V</p>'
        '<div class="SPDesc">One.</div><div class="heading"><p>Mythic Bolt</p></div>'
        '<div class="SPDesc">Two.</div></div><div class="SPDesc">Three.</div>'
    )
    f = fields(html)
    assert f["name"] == "Bolt"
    assert f["headings"] == ["Bolt", "Mythic Bolt"]
    assert f["description"] == "One.Two.Three."


def test_next_node_not_text_gives_empty():
    html = (
        '<div class="SpellDiv"><div class="heading"><p>N</p></div>'
        '<p class="SPDet"><b>S</b><b>Level</b><!-- x --> 3 <b>C</b><b>Components</b><i>V</i></p></div>'
    )
    f = fields(html)
    assert f["level_text"] == "" and f["components_text"] == ""


def test_block_tags_close_paragraph_and_void_elements():
    (page,) = parse("<p>a<div>b</div>c<br>d</p>").children
    (root,) = page.children
    assert (page.tag, root.tag) == ("html", "body")
    tags = [c.tag for c in root.children if not isinstance(c, str)]
    assert tags[:2] == ["p", "div"]


def test_select_text_descendant_and_dedup():
    html = '<div class="A"><div class="A"><span class="B">x</span></div></div><span class="B">y</span>'
    assert select_text(html, ".A .B") == "x"
    assert select_text(html, "span") == "xy"
    assert select_text(None, ".A") == ""
    assert compile_selector("article h1")[0][0] == "article"


def test_classes_of_the_outer_elements_count():
    assert select_text('<html class="a"><body class="SpellDiv"><p class="SPDet">x</p></body></html>', ".a .SpellDiv .SPDet") == "x"
    page = read_spell_page(spell_page("Fire", " wizard 1", " V").replace("<body><div class=\"SpellDiv\">", "<body class=SpellDiv><div>"))
    assert page[:2] == ("ok", "Fire")


def test_ampersands_in_links():
    written = "?id=1&copy=2&amp;x=3&copyx&copy;&lt&notit;"
    page = read_spell_page(spell_page("Fire", " wizard 1", " V", links=(written,)))
    assert page[-1] == ["?id=1&copy=2&x=3&copyx\u00a9<&notit;"]


def test_name_in_a_nested_element():
    assert read_spell_page(spell_page("<i>Fire</i> x", " wizard 1", " V"))[1] == "Fire"


def test_only_ascii_white_space_separates_classes():
    block = '<div class="SpellDiv{}x"><div class="heading"><p>N</p></div></div>'
    assert fields(block.format(" "))["status"] == "empty"
    assert fields(block.format("&nbsp;"))["status"] == "empty"
    assert fields(block.format("\t\n"))["status"] == "malformed"


def test_unclosed_formatting_opens_again_in_the_next_paragraph():
    block = '<div class="SpellDiv"><div class="heading"><p>N</p></div>{}</div>'
    labels = "<b>Level</b> bard 1<i>x</i><i>y</i><b>Components</b> V"
    unclosed = fields(block.format(f'<p class="SPDet"><b>School x</p><p class="SPDet">{labels}</p>'))
    assert unclosed["status"] == "malformed" and unclosed["detail_children"] == 2
    closed = fields(block.format(f'<p class="SPDet"><b>School</b> x</p><p class="SPDet">{labels}</p>'))
    assert closed["status"] == "ok"


def shape(html):
    """A page's body as nested tags and texts."""
    def of(node):
        return node if isinstance(node, str) else [node.tag, *map(of, node.children)]

    return of(parse(html).children[0].children[0])[1:]


def test_formatting_elements_open_again_until_their_end_tag():
    assert shape("<p><b>x</p><p>y</b>z</p>") == [["p", ["b", "x"]], ["p", ["b", "y"], "z"]]
    # White space between the blocks opens the element again, around the second one.
    assert shape("<p><b>x</p> <p>y</p>") == [["p", ["b", "x"]], ["b", " ", ["p", "y"]]]
    assert shape("<p><i><b>x</p></b>y") == [["p", ["i", ["b", "x"]]], ["i", "y"]]
    assert shape("<a>x<a>y</a>z") == [["a", "x"], ["a", "y"], "z"]
    assert shape("<p><b>x</p><script>s</script><hr>") == [["p", ["b", "x"]], ["script", "s"], ["hr"]]
    assert shape("<b><b><b><b>x<p>") == [["b", ["b", ["b", ["b", "x", ["p"]]]]]]
    assert shape("<p><b><b><b><b></p>x")[1] == ["b", ["b", ["b", "x"]]]


def details(lines):
    return labelled_values(parse(f'<div class="SpellDiv"><div class="heading"><p>N</p></div>{lines}</div>'))


def test_details_by_label():
    sheet = dict(zip(("status", "name"), read_detail_sheet(PAGE))) | labelled_values(parse(PAGE))
    assert sheet == {
        "status": "ok", "name": "  Fire & Ice ", "School": "evocation", "Level": "cleric 2, sorcerer/wizard 3",
        "Casting Time": "1 action", "Components": "V, S, M (ash)", "Saving Throw": "none", "Spell Resistance": "yes",
    }
    assert read_detail_sheet(None) == ("empty", *[None] * 9)


def test_labels_in_any_place_and_odd_values():
    assert details('<p class="SPDet"><b>Range</b> a;\u00a0 b ; ;</p><p class="SPDet"> not a value <b> Level\u3000</b></p>') == {
        "Range": "a; b ;", "Level": "",
    }
    assert details('<p class="SPDet"><b>Range</b> 1 <b>level</b> x <i><b>Duration</b></i> y<b>Range</b> 2</p>') == {
        "Range": "1 level x", "Duration": "y",
    }
    # A line inside a line: a label's value ends with the line that the label stands in.
    nested = '<div class="SPDet"><b>School</b> a<div class="SPDet">b<b>Level</b> c</div>d</div>e'
    assert details(nested) == {"School": "ab", "Level": "c"}
    assert details('<div class="SPDet"><b>School</b> a<div class="SPDet">b</div>c<script>x</script></div>d') == {"School": "abc"}
    assert labelled_values(parse('<p class="SPDet"><b>Range</b> outside the spell block</p>')) == {}
