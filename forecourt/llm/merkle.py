"""Merkle trees of documents: equal roots mean equal texts, and differing branches locate edits.

A document is split into sections, and a section into paragraphs, one per line. Each node is the
SHA-256 of its level name and either its text or its children's hashes. Sections use content-defined
chunking: they end at a line without sentences or at a paragraph whose hash is below a threshold, so
inserting or removing a paragraph leaves the other sections unchanged. Each paragraph also stores
short sentence hashes, which measure how much of it is unchanged after an edit.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.names import quoted
from forecourt.llm.in_row import let, regex_literal_sql, running_maxima
from forecourt.llm.text import whole_text_sql

# Sentences end at full stops. Longer ones are split into chunks of LONGEST_SENTENCE characters.
FULL_STOP, LONGEST_SENTENCE = r"\.", 256
# On average, one in eight paragraph hashes sorts below this value and ends a section.
SECTION_BOUNDARY_THRESHOLD = "2"


def _node_hash_sql(level: str, content: str) -> str:
    return f"sha2(concat_ws('', '{level}:', {content}), 256)"


def _split_sentences_sql(line: str) -> str:
    """Build SQL that splits a line into sentences.

    Splitting on a single literal character is several times faster than regex matching.
    """
    sentences_sql = f"split(replace({line}, '。', '.'), {regex_literal_sql(FULL_STOP)})"
    chunks_sql = f"""if(octet_length(words) BETWEEN 1 AND {LONGEST_SENTENCE}, array(words),
        regexp_extract_all(words, '(?s).{{1,{LONGEST_SENTENCE}}}', 0))"""
    return f"flatten(transform({sentences_sql}, words -> {chunks_sql}))"


def _merkle_tree_sql(text_sql: str) -> str:
    paragraph_sql = f"""struct({_node_hash_sql("paragraph", "line")} AS hash, at AS number,
        transform({_split_sentences_sql("line")}, words -> xxhash64(words)) AS sentences)"""
    is_boundary_sql = f"""own.hash < '{SECTION_BOUNDARY_THRESHOLD}' OR size(own.sentences) = 0
        OR own.number = size(paragraphs) - 1"""
    section_paragraphs_sql = "transform(sequence(coalesce(get(ends, at - 1), -1) + 1, last), n -> paragraphs[n])"
    section_sql = let(
        {"members": section_paragraphs_sql},
        f"struct({_node_hash_sql('section', 'members.hash')} AS hash, members AS paragraphs)",
    )
    bindings = {
        "paragraphs": f"transform(split({text_sql}, '\\n'), (line, at) -> {paragraph_sql})",
        "ends": f"filter(paragraphs, own -> {is_boundary_sql}).number",
        "sections": f"transform(ends, (last, at) -> {section_sql})",
    }
    root_sql = _node_hash_sql("document", "sections.hash")
    return let(bindings, f"struct({root_sql} AS root, sections AS sections)")


def _dice_similarity_sql(left_tree: str, right_tree: str) -> str:
    def hash_set_sql(tree: str) -> str:
        sentence_hashes_sql = f"flatten(flatten({tree}.sections.paragraphs).sentences)"
        return f"array_union(array(xxhash64({tree}.root)), {sentence_hashes_sql})"

    return let(
        {"_sets": f"array({hash_set_sql(left_tree)}, {hash_set_sql(right_tree)})"},
        "2D * size(array_intersect(_sets[0], _sets[1])) / (size(_sets[0]) + size(_sets[1]))",
    )


def _unmatched_nodes_sql(left_nodes: str, right_nodes: str) -> str:
    """Build SQL for a left anti join of two node arrays on hash.

    Sorting puts any right-side node first in its run of equal hashes, which identifies matches.
    """
    tagged_sql = """concat(
        transform(_sides[0], (node, at) -> struct(node.hash AS hash, at AS at)),
        transform(_sides[1], node -> struct(node.hash AS hash, -1 AS at)))"""
    run_starts_sql = (
        "transform(_sorted, (own, n) -> if(own.hash = get(_sorted, n - 1).hash, 0, n))"
    )
    unmatched_sql = "filter(_sorted, (own, n) -> _sorted[_first[n]].at >= 0).at"
    bindings = {
        "_sides": f"array({left_nodes}, {right_nodes})",
        "_sorted": f"sort_array({tagged_sql})",
        "_first": running_maxima(run_starts_sql),
    }
    return let(bindings, f"transform(sort_array({unmatched_sql}), at -> _sides[0][at])")


def _tree_diff_sql(old_tree: str, new_tree: str) -> str:
    bindings = {
        "_trees": f"array({old_tree}, {new_tree})",
        "_lost": f"flatten({_unmatched_nodes_sql('_trees[0].sections', '_trees[1].sections')}.paragraphs)",
        "_gained": f"flatten({_unmatched_nodes_sql('_trees[1].sections', '_trees[0].sections')}.paragraphs)",
    }
    removed_sql = _unmatched_nodes_sql("_lost", "_gained")
    added_sql = _unmatched_nodes_sql("_gained", "_lost")
    return let(
        bindings,
        f"struct({removed_sql}.number AS removed, {added_sql}.number AS added)",
    )


def merkle_tree(text_col: str) -> Column:
    """Build the Merkle tree of a text column as a struct of ``root`` and ``sections``.

    A section has a ``hash`` and ``paragraphs``; a paragraph has a ``hash``, a zero-based line
    ``number`` and the hashes of its ``sentences``. Null is treated as empty text. No normalisation
    is applied, so any difference between two texts changes the root.
    """
    return F.expr(_merkle_tree_sql(whole_text_sql(text_col)))


def likeness(left_col: str, right_col: str) -> Column:
    """Return the Dice similarity of two tree columns' root and sentence hashes.

    The similarity is 1 only for identical texts.
    """
    return F.expr(_dice_similarity_sql(quoted(left_col), quoted(right_col)))


def edits(old_col: str, new_col: str) -> Column:
    """Diff two tree columns, returning the line numbers of ``removed`` and ``added`` paragraphs.

    Only sections with no match in the other tree are compared. A modified paragraph appears in
    both lists, and one that only moved appears in neither.
    """
    return F.expr(_tree_diff_sql(quoted(old_col), quoted(new_col)))


def compare_versions(
    df: DataFrame,
    version_cols: Mapping[str, str],
    text_col: str = "text",
    *,
    locate: bool = True,
) -> DataFrame:
    """Add the text's ``fingerprint`` and one comparison column per entry in ``version_cols``.

    ``version_cols`` maps each output column to the text column to compare against. A comparison is
    a struct of the other text's ``fingerprint``, the Dice similarity (``likeness``) and, if
    ``locate`` is set, the paragraph diff (``edits``). Each tree is built once.

    Null is treated as empty text, and texts are hashed without truncation. Each input row,
    including duplicates, produces one output row, so empty input returns an empty result. Existing
    columns with an output name are overwritten; all others are preserved regardless of name.
    """
    comparison_fields = [
        "_other.root AS fingerprint",
        f"{_dice_similarity_sql('_own', '_other')} AS likeness",
    ]
    comparison_fields += (
        [f"{_tree_diff_sql('_own', '_other')} AS edits"] if locate else []
    )
    comparison_sql = let(
        {"_other": _merkle_tree_sql("_text")}, f"struct({', '.join(comparison_fields)})"
    )
    bindings = {
        "_texts": f"array({', '.join(map(whole_text_sql, [text_col, *version_cols.values()]))})",
        "_own": _merkle_tree_sql("_texts[0]"),
        "_found": f"transform(slice(_texts, 2, {len(version_cols)}), _text -> {comparison_sql})",
    }
    output_fields = [
        f"_found[{idx}] AS {quoted(name)}" for idx, name in enumerate(version_cols)
    ]
    result_sql = let(
        bindings,
        f"array(struct({', '.join(['_own.root AS fingerprint', *output_fields])}))",
    )
    passthrough_cols = df.drop("fingerprint", *version_cols).columns
    # A generator is evaluated once per row, no matter how many of its fields are used downstream.
    return df.select(*map(quoted, passthrough_cols), F.inline_outer(F.expr(result_sql)))
