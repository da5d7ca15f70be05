"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect
from collections import Counter
from collections.abc import Sequence

Pair = tuple[int, int]


def align(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return the (``text`` index, ``template`` index) pairs of matching words, increasing in both indices.

    The anchors are the longest increasing subsequence of words that occur exactly once on each side. Each gap between
    anchors is aligned in the same way, since a word that repeats overall may be unique within a gap. Matches are also
    extended to equal words adjacent to an anchor, which handles gaps with no unique word.
    """
    sentinels = [(-1, -1), (len(text), len(template))]
    pairs, gaps = [], [tuple(sentinels)]
    while gaps:
        left, right = gaps.pop()
        text_range = range(left[0] + 1, right[0])
        template_range = range(left[1] + 1, right[1])
        if not text_range or not template_range:
            continue
        edges = [(text_range[0], template_range[0])] * (left not in sentinels) + [
            (text_range[-1], template_range[-1])
        ] * (right not in sentinels)
        anchors = [(i, j) for i, j in edges if text[i] == template[j]][:1]
        if not anchors:
            text_index, template_index = _index_unique_words(
                text, text_range
            ), _index_unique_words(template, template_range)
            anchors = longest_increasing_subsequence(
                [
                    (i, template_index[word])
                    for word, i in text_index.items()
                    if word in template_index
                ]
            )
        if anchors:
            pairs += anchors
            gaps += zip([left, *anchors], [*anchors, right])
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence of pairs that increases in the second element, using patience sorting."""
    pile_tops, pile_nodes = [], []
    for pair in pairs:
        pile = bisect(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        pile_nodes[pile : pile + 1] = [(pair, pile_nodes[pile - 1] if pile else None)]
    node = pile_nodes[-1] if pile_nodes else None
    subsequence = []
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _index_unique_words(words: Sequence[str], positions: range) -> dict[str, int]:
    counts = Counter(words[i] for i in positions)
    return {words[i]: i for i in positions if counts[words[i]] == 1}
