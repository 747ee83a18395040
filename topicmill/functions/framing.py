"""Fixed-length encoder input sequences: start token, text tokens, end token, padding."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_LENGTH = 45
NUM_BOUNDARY_TOKENS = 2


@dataclass(frozen=True)
class SequenceFormat:
    """The start, end and padding token ids, and the fixed length of every input sequence."""

    start_id: int
    end_id: int
    pad_id: int
    max_length: int = MAX_LENGTH

    def __post_init__(self):
        if self.max_length < NUM_BOUNDARY_TOKENS:
            raise ValueError("max_length must leave room for the start and end tokens")

    @property
    def capacity(self) -> int:
        """The maximum number of text tokens, excluding the start and end tokens."""
        return self.max_length - NUM_BOUNDARY_TOKENS

    def truncate(self, tokens: Column) -> Column:
        """Keep the first ``capacity`` tokens or token ids."""
        return F.slice(tokens, 1, self.capacity)

    def input_ids(self, token_ids: Column) -> Column:
        """Truncate the token ids, add the start and end ids, and right-pad to ``max_length``."""
        start, end, pad = (
            F.lit(token_id).cast("bigint")
            for token_id in (self.start_id, self.end_id, self.pad_id)
        )
        padding = F.array_repeat(pad, self._padding(token_ids))
        return F.concat(F.array(start), self.truncate(token_ids), F.array(end), padding)

    def attention_mask(self, token_ids: Column) -> Column:
        """Return a mask of 0 for added padding and 1 elsewhere, even for a literal padding token in the text."""
        pad_length = self._padding(token_ids)
        return F.concat(
            F.array_repeat(F.lit(1), self.max_length - pad_length),
            F.array_repeat(F.lit(0), pad_length),
        )

    def _padding(self, token_ids: Column) -> Column:
        remaining = self.capacity - F.array_size(token_ids)
        return F.when(remaining < 0, 0).otherwise(remaining)
