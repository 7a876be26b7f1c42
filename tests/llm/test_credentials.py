"""All credentials in this module are synthetic test data."""

import hashlib
import itertools
import random
import re
import string

import numpy as np
import pytest
from routerisk.llm.automata import Automaton, encode_tokens

RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def generate_fake_secret(
    seed, prefix, length, alphabet=string.ascii_letters + string.digits
):
    return prefix + "".join(random.Random(seed).choices(alphabet, k=length))


def test_state_merging_preserves_literal_prefix_and_collapses_random_suffix_into_loop():
    automaton = Automaton.infer(
        [generate_fake_secret(seed, "xq_", 30) for seed in range(400)]
    )
    assert len(automaton.successors) <= 8
    held_out_scores = automaton.log_likelihoods(
        *encode_tokens(
            [generate_fake_secret(seed, "xq_", 30) for seed in range(400, 900)]
        )
    )
    other_prefix_scores = automaton.log_likelihoods(
        *encode_tokens(
            [generate_fake_secret(1, "xr_", 30), generate_fake_secret(1, "Xq_", 30)]
        )
    )
    assert (
        np.isfinite(held_out_scores).all()
        and other_prefix_scores[0] < held_out_scores.min()
        and other_prefix_scores[1] == -np.inf
    )


def test_automaton_string_probabilities_sum_to_one():
    rng = random.Random(2)
    automaton = Automaton.infer(
        ["-_" * rng.choice([1, 1, 1, 2]) + rng.choice("+/") for _ in range(2000)]
    )
    strings = [
        "".join(characters)
        for length in range(8)
        for characters in itertools.product("-_+/", repeat=length)
    ]
    assert (
        0.97
        < np.exp(automaton.log_likelihoods(*encode_tokens(strings))).sum()
        <= 1 + 1e-9
    )
