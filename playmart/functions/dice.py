"""Deterministic, hash-based random expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    concat_ws,
    element_at,
    floor,
    get,
    least,
    lit,
    pmod,
    sha2,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    substring,
    transform,
    xxhash64,
)

DEFAULT_SEED = 42


class DeterministicRandom:
    """Generate pseudorandom values that depend only on a seed, a salt and a row's keys.

    ``rand`` and ``sample`` depend on partitioning, so a task retried after an executor failure may produce
    different values. These values are hashes, so they are reproducible on any cluster and in any row order.
    Different salts give independent values.
    """

    def __init__(self, seed: int, *keys: Column | str):
        self._seed = seed
        self._keys = keys

    def at(self, *keys: Column | str) -> DeterministicRandom:
        """Derive a generator with additional keys for part of a row, such as an array element."""
        return DeterministicRandom(self._seed, *self._keys, *keys)

    def bits(self, salt: str) -> Column:
        """Return a random 64-bit integer."""
        return xxhash64(self._label(salt), *self._keys)

    def chance(self, salt: str, probability: float) -> Column:
        """Return true with the given probability."""
        if not 0 <= probability <= 1:
            raise ValueError(f"a probability lies between 0 and 1, got {probability}")
        return shiftrightunsigned(self.bits(salt), 11) < int(probability * 2**53)

    def between(self, salt: str, low: Column | int, high: Column | int) -> Column:
        """Return a uniformly distributed integer between ``low`` and ``high``, inclusive."""
        return pmod(self.bits(salt), lit(high).cast("long") - low + 1) + low

    def pick(self, salt: str, choices: Column | Sequence[str]) -> Column:
        """Return a random element of a non-empty array column or list of single-line strings."""
        array = (
            choices
            if isinstance(choices, Column)
            else split(lit("\n".join(choices)), "\n")
        )
        return element_at(array, self.between(salt, 1, F.size(array)).cast("int"))

    def shuffle(self, salt: str, array: Column) -> Column:
        """Randomly permute an array of distinct elements."""
        keyed = transform(
            array, lambda item: struct(self.at(item).bits(salt), item.alias("item"))
        )
        return sort_array(keyed)["item"]

    def spread_sample(self, salt: str, array: Column, size: Column) -> Column:
        """Sample up to ``size`` elements of an array without replacement and without scanning the array.

        Starting at a random offset, the array is split into equal strata and one element is drawn from each.
        """
        length = F.size(array).cast("long")
        num_samples = least(size.cast("int"), F.size(array))

        def sample_stratum(_: Column, stratum: Column) -> Column:
            start, stop = (
                floor((stratum + offset) * length / num_samples) for offset in (0, 1)
            )
            index = self.between(salt, 0, length - 1) + self.at(stratum).between(
                salt, start, stop - 1
            )
            return get(array, (index % length).cast("int"))

        return transform(array_repeat(lit(0), num_samples), sample_stratum)

    def hex(self, salt: str, num_digits: int) -> Column:
        """Return a random lowercase hexadecimal string of up to 64 digits."""
        return substring(
            sha2(concat_ws("/", self._label(salt), *self._keys), 256), 1, num_digits
        )

    def _label(self, salt: str) -> Column:
        return lit(f"{self._seed}/{salt}")
