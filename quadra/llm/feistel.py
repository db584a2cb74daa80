"""A keyed, format-preserving permutation of mixed-radix numbers, built as a Feistel network of column expressions."""

import string
from collections.abc import Callable
from dataclasses import dataclass, field
from hashlib import sha256

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_ROUNDS = 10

# Characters are only substituted within their own alphabet: digits, Latin, accented Latin, Greek or Cyrillic.
ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïñòóôõöøùúûüý",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), 0)


@dataclass(frozen=True)
class FeistelCipher:
    """A tweakable cipher that encrypts under ``key``, or decrypts if ``inverse``. Each tweak selects a permutation."""

    key: str = field(repr=False)
    inverse: bool = False

    def permute(self, digits: Column, radices: Column, tweak: Column) -> Column:
        """Map ``digits`` to new digits in the same radices. Alternating halves add a keyed hash of the other half."""
        midpoint = F.floor(F.size(radices) / 2).cast("int")
        hash_prefix = [
            F.lit(sha256(self.key.encode()).hexdigest()),
            tweak,
            radices.cast("string"),
        ]

        def apply_round(state: Column, round_idx: Column) -> Column:
            def is_active_half(pos: Column) -> Column:
                return (pos < midpoint) == (round_idx % 2 == 0)

            def shift_digit(seed: Column, digit: Column, pos: Column) -> Column:
                shift = F.conv(
                    F.substring(F.sha2(F.concat(seed, pos), 256), 1, 14), 16, 10
                ).cast("bigint")
                shifted = F.pmod(
                    digit - shift if self.inverse else digit + shift,
                    F.get(radices, pos),
                )
                return F.when(is_active_half(pos), shifted).otherwise(digit)

            fixed_half = F.filter(state, lambda _, pos: ~is_active_half(pos)).cast(
                "string"
            )
            seed = F.sha2(F.concat_ws("|", *hash_prefix, round_idx, fixed_half), 256)
            return let(
                seed,
                lambda bound: F.transform(
                    state, lambda digit, pos: shift_digit(bound, digit, pos)
                ),
            )

        rounds = sorted(range(NUM_ROUNDS), reverse=self.inverse)
        return F.aggregate(
            F.sequence(F.lit(rounds[0]), F.lit(rounds[-1])),
            digits.cast("array<bigint>"),
            apply_round,
        )

    def scramble(self, text: Column, tweak: Column) -> Column:
        """Permute the letters and digits of ``text`` as one mixed-radix number. Case and all other characters are
        preserved and do not affect the permutation."""
        alphabets = F.lit(list(ALPHABETS))

        def annotate_char(char: Column, pos: Column) -> Column:
            char_alphabet = F.get(
                F.filter(
                    alphabets, lambda alphabet: F.contains(alphabet, F.lower(char))
                ),
                0,
            )
            return F.struct(
                char.alias("character"),
                pos.alias("place"),
                char_alphabet.alias("alphabet"),
            )

        def build_digit_map(alnum_entries: Column) -> Column:
            digits = F.transform(
                alnum_entries,
                lambda entry: F.position(F.lower(entry["character"]), entry["alphabet"])
                - 1,
            )
            radices = F.transform(
                alnum_entries, lambda entry: F.length(entry["alphabet"])
            )
            return F.map_from_arrays(
                alnum_entries["place"],
                let(radices, lambda bound: self.permute(digits, bound, tweak)),
            )

        def substitute_char(entry: Column, digit_map: Column) -> Column:
            old_char = entry["character"]
            new_char = F.substr(
                entry["alphabet"], digit_map[entry["place"]] + 1, F.lit(1)
            )
            return F.coalesce(
                F.when(old_char == F.lower(old_char), new_char).otherwise(
                    F.upper(new_char)
                ),
                old_char,
            )

        def substitute_all(entries: Column) -> Column:
            digit_map = let(
                F.filter(entries, lambda entry: entry["alphabet"].isNotNull()),
                build_digit_map,
            )
            return let(
                digit_map,
                lambda bound: F.transform(
                    entries, lambda entry: substitute_char(entry, bound)
                ),
            )

        return F.array_join(
            let(
                F.transform(F.regexp_extract_all(text, F.lit("."), 0), annotate_char),
                substitute_all,
            ),
            "",
        )
