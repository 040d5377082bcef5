"""DOM node features for main-text extraction: text density, tags and attributes, depth, siblings and ancestors."""

import numpy as np

from redloom.llm.dom import ATTRIBUTE_TOKENS, FEATURE_BITS, NAME_FEATURES, Forest

_CONTENT_ROLES = ["article", "main", "named_content"]
_BOILERPLATE_TAGS = ["nav", "header", "footer", "aside", "form", "control", "hidden"]
_BOILERPLATE_NAMES = [name for name in ATTRIBUTE_TOKENS if name not in _CONTENT_ROLES]

# Minimum number of non-link characters for a text block to count as prose.
PROSE_CHARS = 100


def compute_node_features(forest: Forest) -> np.ndarray:
    """Return one feature row per node. Features are language-independent and depend only on the node's own page."""
    stats = _NodeStats(forest)
    groups = [
        stats.density,
        stats.siblings,
        stats.marks,
        stats.surroundings,
        stats.landmarks,
    ]
    return np.stack(
        [column.astype(np.float32) for group in groups for column in group()], axis=1
    )


class _NodeStats:
    def __init__(self, forest: Forest):
        self.forest = forest
        self.parents = forest.parents
        self.levels = forest.levels()
        self.numbers = np.arange(len(forest.parents))
        self.roots = np.maximum.accumulate(self.numbers * (forest.depths == 0))
        self.is_element = ~forest.has("text")
        self.own_chars = np.fromiter(
            map(len, forest.texts), np.int64, len(forest.texts)
        )
        self.chars = forest.subtree_sums(self.own_chars)
        self.blocks = forest.subtree_sums(~self.is_element)
        self.link_density = _safe_ratio(
            forest.subtree_sums(forest.link_chars), self.chars
        )
        self.page_share = _safe_ratio(self.chars, self.chars[self.roots])

        self.is_clutter = (
            forest.has(*_BOILERPLATE_TAGS, *_BOILERPLATE_NAMES) & self.is_element
        )
        self.is_headline = forest.has("headline") & self.is_element
        self.headlines = forest.subtree_sums(self.is_headline)
        self.block_elements = self._nearest(self.is_element & ~forest.has("inline"))
        # Index of the first text block at or after each node.
        next_text = np.minimum.accumulate(
            np.where(self.is_element, self.numbers[-1], self.numbers)[::-1]
        )[::-1]
        self.first_chars = self.own_chars[next_text] * (self.chars > 0)
        self.is_headed = forest.has("headline", "heading")[
            self.block_elements[next_text]
        ] & (self.blocks > 1)

    def density(self) -> list[np.ndarray]:
        """Return text length and density features for each node and its parent, plus the node's position and depth."""
        per_node = self.chars / (self.forest.ends - self.numbers)
        per_block = _safe_ratio(self.chars, self.blocks)
        subtree = [
            self.chars,
            self.blocks,
            per_node,
            per_block,
            self.link_density,
            self.page_share,
        ]
        # A text block's parent element adds no information, so use its grandparent instead.
        ancestors = np.where(self.is_element, self.parents, self.parents[self.parents])
        char_offsets = np.cumsum(self.own_chars) - self.own_chars
        position = _safe_ratio(
            char_offsets - char_offsets[self.roots], self.chars[self.roots]
        )
        block_share = _safe_ratio(self.chars, self.chars[self.block_elements])
        return [
            *subtree,
            *(values[ancestors] for values in subtree),
            position,
            self.forest.depths,
            block_share,
        ]

    def siblings(self) -> list[np.ndarray]:
        """Return features comparing each node's element with all its siblings and with the two adjacent ones."""
        children = np.flatnonzero(self.forest.depths)
        n_children = np.bincount(self.parents[children], minlength=len(self.parents))
        max_chars = np.zeros_like(self.chars)
        np.maximum.at(max_chars, self.parents[children], self.chars[children])
        left = children[
            self.forest.ends[children] < self.forest.ends[self.parents[children]]
        ]
        right = self.forest.ends[left]
        columns = [
            n_children,
            n_children[self.parents],
            _safe_ratio(self.chars, n_children)[self.parents],
        ]
        columns += [
            _safe_ratio(self.chars, max_chars[self.parents]),
            _safe_ratio(self.chars, self.chars[self.parents]),
        ]
        for values in (self.chars, self.link_density):
            for nodes, neighbours in [(left, right), (right, left)]:
                columns.append(np.full(len(values), -1.0))
                columns[-1][nodes] = values[neighbours]
        element = np.where(self.is_element, self.numbers, self.parents)
        return [column[element] for column in columns]

    def marks(self) -> list[np.ndarray]:
        """Encode each tag role and attribute token as 2 if the node has it, 1 if only an ancestor does, else 0."""
        inherited = self.forest.marks.copy()
        for level in self.levels[1:]:
            inherited[level] |= inherited[self.parents[level]]
        return [
            np.add(inherited & bit > 0, self.forest.marks & bit > 0, dtype=np.int8)
            for bit in FEATURE_BITS.values()
        ]

    def surroundings(self) -> list[np.ndarray]:
        """Return features of the nearest enclosing content, boilerplate and list-entry elements."""
        forest, headlines = self.forest, self.headlines
        is_content = forest.has("article", "main") | (
            forest.has("named_content") & ~self.is_clutter
        )
        n_content, n_articles = (
            forest.subtree_sums(self.is_element & mask)
            for mask in (is_content, forest.has("article"))
        )
        boilerplate = self._nearest(self.is_clutter)
        content = self._nearest(self.is_element & is_content)
        seen_headlines = np.cumsum(self.is_headline)

        columns = [
            np.sign(boilerplate - content),
            seen_headlines - seen_headlines[self.roots],
        ]
        for counts in (headlines, n_content, n_articles):
            columns += [counts, counts[self.roots], _at(counts, boilerplate)]
        columns += [
            _at(values, content) for values in (headlines, n_content, self.page_share)
        ]
        # How reliable a boilerplate name is depends on its wording and on the element that carries it.
        name_flags = [
            forest.has(name)
            for name in [*NAME_FEATURES, "inline", "named_advert", "named_comments"]
        ]
        columns += [
            _at(values, boilerplate)
            for values in [*name_flags, forest.has(*_BOILERPLATE_TAGS), *self._shape()]
        ]
        # Comments and teasers appear as repeated sibling containers, each with a short line followed by more text.
        is_entry = (
            self.is_element
            & (self.blocks > 1)
            & (self.first_chars < PROSE_CHARS / 2)
            & ~self.is_headed
        )
        is_entry &= ~forest.has("table", "paragraph", "inline")
        n_entries = np.bincount(
            self.parents, is_entry * (forest.depths > 0), len(is_entry)
        )
        return [
            *columns,
            self._nearest(n_entries > 1) >= 0,
            _at(n_entries[self.parents], self._nearest(is_entry)),
        ]

    def landmarks(self) -> list[np.ndarray]:
        """Return each node's position relative to several article candidates, chosen more by text than by names."""
        forest = self.forest
        non_link_chars = self.own_chars - self.forest.link_chars
        is_named = (
            forest.has("plain_word")
            & forest.has("unqualified")
            & forest.has("in_class", "whole_name")
        )
        # A boilerplate element containing a headline and prose may just be a misleadingly named page wrapper.
        is_wrapper = (self.headlines > 0) & (
            forest.subtree_sums(non_link_chars >= PROSE_CHARS) > 1
        ) | forest.has("main")
        is_excluded = (
            self.is_element
            & (forest.has(*_BOILERPLATE_TAGS) | is_named)
            & (forest.subtree_sums(is_wrapper) == 0)
        )
        is_eligible = self._nearest(is_excluded) < 0

        is_container = (
            self.is_element
            & (self.blocks > 1)
            & ~forest.has("paragraph", "headline", "heading", "inline")
        )
        containers = self._nearest(is_container | (forest.depths == 0))
        densest = self._best(
            np.bincount(containers, non_link_chars * is_eligible, len(containers))
        )
        # A headline inside boilerplate is the site name, unless that boilerplate is the header of a content element.
        in_content = (
            self._nearest(forest.has(*_CONTENT_ROLES) & ~is_excluded & self.is_element)
            >= 0
        )
        title = self._best(
            self.is_headline * (is_eligible + 2 * in_content) * (2 - self.link_density)
        )
        is_prose = (
            is_eligible
            & (non_link_chars >= PROSE_CHARS)
            & ~forest.has("headline", "heading")
        )
        lead = self._best(is_prose * (1 + (self.numbers > title)))
        has_lead = self._holds(lead)
        has_title = self._holds(title)
        intro = self._best(
            (has_lead & (has_title | ((title < 0) & self.is_headed)))
            * (1 + forest.depths)
        )
        eligible_chars = forest.subtree_sums(non_link_chars * is_eligible)
        article_scores = (
            _safe_ratio(eligible_chars, self.chars[self.roots])
            + has_lead
            + 2 * has_title
        )
        article = self._best((self.is_element & forest.has("article")) * article_scores)

        columns = [is_eligible, self.numbers == title, self.parents == title]
        shape = self._shape()
        for candidate in (densest, _at(containers, lead), intro, article):
            is_within = (candidate <= self.numbers) & (
                self.numbers < _at(forest.ends, candidate)
            )
            conditions = [
                candidate < 0,
                self._holds(candidate),
                is_within,
                self.numbers < candidate,
            ]
            columns += [
                np.select(conditions, [0, 4, 3, 2], 1),
                _at(self.page_share, candidate),
            ]
        # A branch is a maximal subtree off the path from the root to the lead paragraph.
        branch = self._nearest(has_lead[self.parents] & ~has_lead)
        height = _at(forest.depths, _at(containers, lead)) - _at(forest.depths, branch)
        return [*columns, height, *(_at(values, branch) for values in shape)]

    def _shape(self) -> list[np.ndarray]:
        """Return structural features of each element, including how many of it and its siblings start with a heading."""
        forest = self.forest
        n_headed = np.bincount(
            self.parents,
            self.is_headed & self.is_element & ~self.is_clutter,
            len(self.parents),
        )
        prose_chars = forest.subtree_sums(
            self.own_chars * (self.own_chars >= PROSE_CHARS)
        )
        tag_flags = [
            forest.has("section"),
            forest.has("article", "main"),
            forest.has("box"),
        ]
        text_stats = [
            self.page_share,
            self.blocks,
            self.link_density,
            _safe_ratio(prose_chars, self.chars),
            self.first_chars,
        ]
        n_containers = forest.subtree_sums(
            self.is_element & forest.has("box", "article", "form", "control")
        )
        return [
            *tag_flags,
            *text_stats,
            n_containers,
            self.is_headed,
            n_headed[self.parents],
        ]

    def _nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return the index of each node's nearest ancestor-or-self selected by ``mask``, or -1 if there is none."""
        nearest = np.where(mask, self.numbers, -1)
        for level in self.levels[1:]:
            nearest[level] = np.maximum(nearest[level], nearest[self.parents[level]])
        return nearest

    def _best(self, scores: np.ndarray) -> np.ndarray:
        """Return, for each node, the first top-scoring node on its page, or -1 if no score there is positive."""
        max_scores = np.zeros(len(scores))
        argmax = np.full(len(scores), len(scores))
        np.maximum.at(max_scores, self.roots, scores.astype(float))
        best = np.flatnonzero(scores == max_scores[self.roots])
        np.minimum.at(argmax, self.roots[best], best)
        return np.where(max_scores > 0, argmax, -1)[self.roots]

    def _holds(self, targets: np.ndarray) -> np.ndarray:
        """Return whether each node is or contains the corresponding node in ``targets``."""
        return (self.numbers <= targets) & (targets < self.forest.ends)


def _at(values: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return np.where(nodes < 0, -1, values[nodes])


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
