"""Check analytic gradients against finite differences and verify that the networks use their full input."""

import numpy as np
import pytest

from tillwise.llm.block_network import BlockNetwork
from tillwise.llm.byte_network import ByteNetwork, chunks_of


def with_random_weights(network, random):
    network.weights = {
        name: random.normal(0, 0.5, values.shape)
        for name, values in network.weights.items()
    }
    return network


def byte_case(random):
    texts = [
        random.integers(256, size=(n_chunks, 256), dtype=np.uint8)
        for n_chunks in (1, 3, 2)
    ]
    return (
        ByteNetwork(random, 0.5, filters=3, width=2, hidden=2),
        texts,
        np.array([0, 1, 0.5]),
    )


def block_case(random):
    pages = [random.normal(size=(n_blocks, 5)) for n_blocks in (2, 4, 1)]
    return (
        BlockNetwork(random, 5, embedding=3, hidden=2),
        pages,
        np.array([0, 1, 1, np.nan, 0, 1, 0]),
    )


@pytest.mark.parametrize("case", [byte_case, block_case])
def test_gradients_match_finite_differences(case):
    rng = np.random.default_rng(1)
    network, inputs, labels = case(rng)

    def compute_loss() -> float:
        probabilities = network.probabilities(inputs)
        return -np.nansum(
            labels * np.log(probabilities) + (1 - labels) * np.log1p(-probabilities)
        ) / len(labels)

    for name, gradient in (
        with_random_weights(network, rng).gradients(inputs, labels).items()
    ):
        base_loss = compute_loss()
        perturbation = rng.normal(0, 1e-8, gradient.shape)
        network.weights[name] += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=1e-14
        ), name


@pytest.mark.parametrize("length", [0, 1, 84, 85, 86, 160, 5000])
def test_overlapping_chunks_cover_every_8_char_window(length):
    text = "".join(map(chr, range(0x4E00, 0x4E00 + length)))
    chunks = [chunk.tobytes() for chunk in chunks_of(text)]
    assert all(
        any(text[start : start + 8].encode() in chunk for chunk in chunks)
        for start in range(length + 1)
    )


def test_block_prediction_uses_bidirectional_context_from_same_page_only():
    rng = np.random.default_rng(2)
    network = with_random_weights(BlockNetwork(rng, 5, embedding=3, hidden=4), rng)
    page, other_page = rng.normal(size=(2, 7, 5))
    baseline = network.probabilities([page])
    np.testing.assert_allclose(
        network.probabilities([other_page[:3], page, other_page])[3:10], baseline
    )
    for end in (0, -1):
        perturbed_page = page.copy()
        perturbed_page[end] += 1
        assert network.probabilities([perturbed_page])[3] != pytest.approx(baseline[3])
