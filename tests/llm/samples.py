"""Generators for small synthetic corpora."""

import random

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string"


def make_documents_df(spark, texts):
    """Build a documents DataFrame with sequential ids from 0 and shuffled row order."""
    rows = list(enumerate(texts))
    random.Random(0).shuffle(rows)
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def generate_text(
    rng,
    num_words,
    syllables=("ka", "lo", "mi", "ne", "su", "tra", "ve", "zo", "pi", "dur"),
):
    word_syllables = (
        rng.choices(syllables, k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def generate_sequences_with_repeats(rng, alphabet, count, max_segment_length):
    """Generate sequences mixing random items, periodic runs and segments copied from earlier output."""
    sequences = []
    for _ in range(count):
        sequences.append(sequence := [])
        for _ in range(rng.randrange(6)):
            source = rng.choice(sequences)
            size = rng.randint(1, max_segment_length)
            start = rng.randrange(len(source) + 1)
            random_items = rng.choices(alphabet, k=size)
            periodic_run = (random_items[: rng.randint(1, 3)] * size)[:size]
            sequence += rng.choice(
                [
                    random_items,
                    random_items,
                    periodic_run,
                    source[start:][:size],
                    source[:size],
                ]
            )
    return sequences
