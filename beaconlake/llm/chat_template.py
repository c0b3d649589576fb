"""Render conversation turns as training text with a loss mask, and parse both back.

Only built-in DataFrame functions are used, and the cost is linear in conversation length.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The loss mask holds one of these characters per code point of the formatted text.
LOSS, NO_LOSS, TURN_BEGINS = "1", "0", "|"

_ESCAPE = "&#"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as `turn_start`, role, `role_end`, text, `turn_end`.

    Within roles and texts, these markers and the `reserved` markers of other templates are escaped
    by replacing their first character with a numeric character reference: `</s>` becomes
    `&#60;/s>`. The `&#` prefix is escaped too, so escaping is reversible. All other text is
    unchanged.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: Sequence[str] = ("<s>", "</s>", "[INST]", "[/INST]", "<|")
    trained_role: str = "assistant"

    def __post_init__(self):
        first_chars = {marker[:1] for marker in self._controls}
        if any(
            not re.fullmatch(r"[^&#;\d][^&]+", marker) for marker in self._controls
        ) or any(first_chars.intersection(marker[1:]) for marker in self._controls):
            raise ValueError(
                "control strings must start with a character that is inside none"
            )

    def format(self, conversations: DataFrame) -> DataFrame:
        """Render `turns` into `formatted` and `loss_mask`, with loss on `trained_role` text only.

        Null roles and texts are treated as empty. An empty `turns` array yields empty strings, and
        a null one yields nulls. All rows are preserved, including duplicates. Other columns pass
        through unless they share a name with an output column.
        """
        escaped_turns = F.transform(
            "turns",
            lambda turn: F.array(
                *(self.escape(turn[name]) for name in ("role", "text"))
            ),
        )
        return conversations.withColumns(
            {
                "formatted": F.array_join(F.transform(escaped_turns, self._render), ""),
                "loss_mask": F.array_join(F.transform(escaped_turns, self._mask), ""),
            }
        )

    def read_back(self, formatted_df: DataFrame) -> DataFrame:
        """Parse `formatted` into `turns`, and add the text `loss_mask` selects as `loss_text`."""
        segments = _segments_after_marker(F.col("formatted"), self.turn_start)
        masks = _segments_after_marker(F.col("loss_mask"), self._opening_mask)

        def extract_loss_text(turn: Column, mask: Column) -> Column:
            length = F.length(F.btrim(mask, F.lit(NO_LOSS)))
            return self.unescape(F.substring(turn, F.instr(mask, LOSS), length))

        return formatted_df.withColumns(
            {
                "turns": F.transform(segments, self._parse),
                "loss_text": F.array_join(
                    F.zip_with(segments, masks, extract_loss_text), ""
                ),
            }
        )

    def escape(self, text: Column) -> Column:
        text = F.coalesce(text, F.lit(""))
        for marker in (_ESCAPE, *self._controls):
            text = F.replace(text, F.lit(marker), F.lit(_escape_marker(marker)))
        return text

    def unescape(self, text: Column) -> Column:
        for marker in (*reversed(self._controls), _ESCAPE):
            text = F.replace(text, F.lit(_escape_marker(marker)), F.lit(marker))
        return text

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    @property
    def _opening_mask(self) -> str:
        return TURN_BEGINS.ljust(len(self.turn_start), NO_LOSS)

    def _render(self, turn: Column) -> Column:
        start, separator, end = map(
            F.lit, (self.turn_start, self.role_end, self.turn_end)
        )
        return F.concat(start, turn[0], separator, turn[1], end)

    def _mask(self, turn: Column) -> Column:
        mask_char = F.when(turn[0] == self.trained_role, LOSS).otherwise(NO_LOSS)
        return F.concat(
            F.lit(self._opening_mask),
            F.repeat(F.lit(NO_LOSS), F.length(turn[0]) + len(self.role_end)),
            F.repeat(mask_char, F.length(turn[1])),
            F.lit(NO_LOSS * len(self.turn_end)),
        )

    def _parse(self, turn: Column) -> Column:
        body = F.substring_index(turn, self.turn_end, 1)
        role, text = (F.substring_index(body, self.role_end, side) for side in (1, -1))
        return F.struct(
            self.unescape(role).alias("role"), self.unescape(text).alias("text")
        )


def _escape_marker(marker: str) -> str:
    return f"{_ESCAPE}{ord(marker[0])};{marker[1:]}"


def _segments_after_marker(text: Column, marker: str) -> Column:
    """Split `text` on `marker`, dropping the segment before the first occurrence."""
    return F.filter(F.split(text, re.escape(marker)), lambda _, position: position > 0)
