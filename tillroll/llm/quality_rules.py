"""Line-level cleaning: remove non-prose lines, then flag documents by how much text was removed.

A good page keeps its main content and has its menu and footer stripped; a page that consists mostly
of such lines is rejected. Everything runs in a single pass over the texts, without a shuffle.
"""

import re
import string
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tasks import (
    to_numpy_mask,
    to_list_array,
    lengths_to_offsets,
    segment_sums,
    with_computed_columns,
)
from tillroll.llm.words import Words, count_characters

SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = ".!?…。！？؟।"

# Separators and link labels commonly found in navigation menus.
MENU_SEPARATORS = ("|", "||", "»", "›", ">", ">>", "•", "·", "/", "::")
MENU_ITEMS = (
    "about us",
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases that identify legal notices, banners and placeholder text.
BOILERPLATE = (
    "all rights reserved",
    "cookie policy",
    "copyright ©",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "lost_chars long, clean_text string, "
    "removed_lines array<struct<start: long, end: long, rule: string>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality filters.

    Attributes:
        max_unfinished: maximum fraction of a line that may follow its last sentence terminator.
        max_punctuation: maximum fraction of a line's word characters that may be ASCII punctuation,
            after allowing one punctuation mark per word for normal prose.
        max_separators: maximum fraction of a line's words that may be menu separators. Applies only
            to lines with at least two separators.
        max_notice_words: maximum word count of lines checked for boilerplate phrases.
        max_lost: maximum fraction of a document's word characters that may be removed.
    """

    max_unfinished: float = 0.5
    max_punctuation: float = 0.1
    max_separators: float = 0.15
    max_notice_words: int = 30
    menu_items: tuple[str, ...] = MENU_ITEMS
    boilerplate: tuple[str, ...] = BOILERPLATE
    min_words: int = 50
    max_repeated_percent: int = 50
    max_lost: float = 0.5


def clean_lines(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``clean_text``, quality metrics for the original text, and a ``kept`` flag to each row.

    Words are delimited by ASCII whitespace, and lines by ``\\n``. The other added columns are:

    - ``n_words``, ``word_chars`` (code points in words) and ``lost_chars`` (those in removed lines);
    - ``n_symbols`` and ``n_dup_lines`` (non-blank lines that duplicate an earlier line);
    - ``n_repeat_words``: words that belong to a trigram repeated within the text;
    - ``removed_lines``: the code point ranges deleted to produce ``clean_text``, each with the rule
      it violated;
    - ``base_failed``: too few words or too many repeated words, regardless of the line-level rules.

    Each row is evaluated on its own full text, so duplicate rows get identical results and nulls in
    other columns have no effect. A null or empty text gets 0 for every metric and is not kept. A
    document exactly at a threshold passes.
    """
    metrics_df = with_computed_columns(
        documents, lambda batch: _compute_metrics(batch["text"], rules), _METRICS_SCHEMA
    )
    word_count = F.col("n_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > rules.max_repeated_percent * word_count
    )
    base_failed = (word_count < rules.min_words) | is_repetitive
    within_loss_limit = F.col("lost_chars") <= rules.max_lost * F.col("word_chars")
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_loss_limit}
    )


def line_deletions(texts: pa.Array, rules: QualityRules = QualityRules()) -> pa.Array:
    """Compute ``removed_lines`` as in `clean_lines`, for texts already loaded in a task."""
    return _compute_metrics(texts, rules)["removed_lines"]


class _Lines:
    """The lines of a batch of texts, flattened into a single array."""

    def __init__(self, texts: pa.Array):
        line_lists = pc.split_pattern(texts.fill_null(""), "\n")
        self.strings = line_lists.flatten()
        self.offsets = line_lists.offsets.to_numpy()
        self.owners = pc.list_parent_indices(line_lists).to_numpy()
        self.words = Words.of(self.strings)
        self.word_counts = self.words.count()
        self.word_chars = self.words.total(pc.utf8_length(self.words.vocabulary))
        codes = self.strings.dictionary_encode().indices.to_numpy()
        is_duplicate = pd.Index(self.owners * len(codes) + codes).duplicated()
        self.is_repeat = is_duplicate & (self.word_counts > 0)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return segment_sums(values, self.offsets)

    def failures(self, rules: QualityRules) -> dict[str, np.ndarray]:
        """Return a boolean mask of the violating lines for each rule."""
        vocabulary = self.words.vocabulary
        separator_counts = self.words.total(
            pc.is_in(vocabulary, pa.array(MENU_SEPARATORS))
        )
        is_menu = (separator_counts >= 2) & (
            separator_counts > rules.max_separators * self.word_counts
        )
        is_link = self._say(rules.menu_items, r"^[^\pL\pN]*({})[^\pL\pN]*$", rules)
        punct_counts = self.words.total(
            count_characters(vocabulary, string.punctuation)
        )
        # Allow two extra punctuation marks for quotes or brackets around a short line.
        is_noisy = (
            punct_counts - self.word_counts - 2
            > rules.max_punctuation * self.word_chars
        )
        return {
            "navigation": is_menu | is_link,
            "boilerplate": self._say(rules.boilerplate, "{}", rules) | self.is_repeat,
            "punctuation": is_noisy | (self._unfinished_share() > rules.max_unfinished),
        }

    def ranges(self, is_removed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's code point range, including the newline to delete along with it."""
        boundaries = lengths_to_offsets(pc.utf8_length(self.strings).to_numpy() + 1)
        start_line = self.offsets[self.owners]
        end_line = self.offsets[self.owners + 1]
        cumulative_kept = lengths_to_offsets(~is_removed)
        follows_kept_line = cumulative_kept[:-1] > cumulative_kept[start_line]
        ends = np.minimum(boundaries[1:] - follows_kept_line, boundaries[end_line] - 1)
        return (
            boundaries[:-1] - follows_kept_line - boundaries[start_line],
            ends - boundaries[start_line],
        )

    def _say(
        self, phrases: tuple[str, ...], template: str, rules: QualityRules
    ) -> np.ndarray:
        """Return a mask of lines with at most ``max_notice_words`` words that match any phrase."""
        mask = (self.word_counts <= rules.max_notice_words) & bool(phrases)
        pattern = template.format("|".join(map(re.escape, phrases)))
        short_lines = self.strings.filter(mask)
        mask[mask] = to_numpy_mask(
            pc.match_substring_regex(short_lines, pattern, ignore_case=True)
        )
        return mask

    def _unfinished_share(self) -> np.ndarray:
        reversed_lines = pc.utf8_reverse(pc.ascii_rtrim_whitespace(self.strings))
        tail_bytes = pc.find_substring_regex(
            reversed_lines, f"^[:;]|[{SENTENCE_ENDS}]"
        ).to_numpy()
        return np.where(
            tail_bytes < 0,
            1,
            tail_bytes / np.maximum(pc.binary_length(reversed_lines).to_numpy(), 1),
        )


def _compute_metrics(texts: pa.Array, rules: QualityRules) -> dict[str, object]:
    lines = _Lines(texts)
    failures = lines.failures(rules)
    violations = np.column_stack(list(failures.values()))
    # Keep blank lines because they separate paragraphs.
    is_removed = violations.any(axis=1) & (lines.word_counts > 0)
    first_violation = pa.array(list(failures)).take(violations.argmax(axis=1))
    ranges = pa.StructArray.from_arrays(
        [*lines.ranges(is_removed), first_violation], ["start", "end", "rule"]
    )
    kept_lines = to_list_array(
        lines.strings.filter(~is_removed),
        lengths_to_offsets(lines.per_text(~is_removed)),
    )
    words = replace(
        lines.words, owners=lines.owners[lines.words.owners], texts=len(texts)
    )
    return {
        "n_words": words.count(),
        "word_chars": lines.per_text(lines.word_chars),
        "n_symbols": words.total(count_characters(words.vocabulary, SYMBOLS)),
        "n_dup_lines": lines.per_text(lines.is_repeat),
        "n_repeat_words": words.count(words.in_repeated_triple()),
        "lost_chars": lines.per_text(lines.word_chars * is_removed),
        "clean_text": pc.binary_join(kept_lines, pa.scalar("\n", texts.type)),
        "removed_lines": to_list_array(
            ranges.filter(is_removed), lengths_to_offsets(lines.per_text(is_removed))
        ),
    }
