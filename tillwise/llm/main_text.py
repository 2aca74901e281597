"""Extract the main text of web pages by classifying each block with a recurrent network run over the whole page."""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import compress, islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import slice_by_size, with_text_udf_columns
from tillwise.llm.block_network import BlockNetwork
from tillwise.llm.learning import Weights, minimise
from tillwise.llm.page_blocks import (
    N_INPUTS,
    vectorise_blocks,
    infer_weak_label,
    parse_blocks,
)
from tillwise.llm.page_examples import generate_labelled_pages
from tillwise.llm.sampling import hash_sample

_BLOCK_BATCH_SIZE = 20_000


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the block classifier.

    Training uses `made_up_pages` synthetic pages plus up to `max_pages` corpus pages of at most `max_page_bytes` each.
    """

    made_up_pages: int = 2000
    max_pages: int = 200
    max_page_bytes: int = 100_000
    steps: int = 300
    batch_pages: int = 32
    rate: float = 0.01
    embedding: int = 32
    hidden: int = 16
    seed: int = 8


DEFAULT_TRAINING_CONFIG = TrainingConfig()


def with_main_text(
    pages_df: DataFrame, network: BlockNetwork, html_col: str = "html"
) -> DataFrame:
    """Add a `text` column containing the blocks classified as main content, one per line in page order.

    Null pages and pages without main content yield an empty string. Pages are parsed in full regardless of length or
    nesting depth, even if the HTML is malformed or truncated. Rows are processed independently, without a shuffle.
    """

    def extract_main_text(batch: list[str]) -> tuple[list[str]]:
        parsed_pages = [parse_blocks(page) for page in batch]
        non_empty_pages = [blocks for blocks in parsed_pages if blocks]
        predictions = []
        for batch_slice in slice_by_size(
            [len(blocks) for blocks in non_empty_pages], _BLOCK_BATCH_SIZE
        ):
            predictions += (
                network.probabilities(
                    [
                        vectorise_blocks(blocks)
                        for blocks in non_empty_pages[batch_slice]
                    ]
                )
                >= 0.5
            ).tolist()
        is_main = iter(predictions)
        main_blocks = (
            compress(blocks, list(islice(is_main, len(blocks))))
            for blocks in parsed_pages
        )
        return (["\n".join(block.text for block in blocks) for blocks in main_blocks],)

    return with_text_udf_columns(pages_df, html_col, extract_main_text, "text string")


def fit_to_corpus(
    pages_df: DataFrame,
    training: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    html_col: str = "html",
) -> BlockNetwork:
    """Train without annotations, using synthetic pages and sampled pages weakly labelled from unambiguous markup."""
    eligible_df = pages_df.select(html_col).filter(
        F.octet_length(html_col) <= training.max_page_bytes
    )
    sampled_pages = [
        (page, None)
        for (page,) in hash_sample(eligible_df, html_col, training.max_pages).collect()
    ]
    return fit(
        [
            *generate_labelled_pages(training.made_up_pages, training.seed),
            *sampled_pages,
        ],
        training,
    )


def fit(
    examples: Iterable[tuple[str, str | None]],
    training: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> BlockNetwork:
    """Train on (HTML, main text) pairs, where the main text has one block per line.

    If the text is None, weak labels are inferred from the markup, and the page is skipped if none are positive.
    """
    labelled_pages = []
    for page, text in examples:
        blocks, lines = parse_blocks(page), set((text or "").split("\n"))
        labels = [
            infer_weak_label(block) if text is None else block.text in lines
            for block in blocks
        ]
        if blocks and (text is not None or 1 in labels):
            labelled_pages.append(
                (vectorise_blocks(blocks), np.array(labels, np.float32))
            )
    if not labelled_pages:
        raise ValueError("The example pages hold no text")
    rng = np.random.default_rng(training.seed)
    network = BlockNetwork(rng, N_INPUTS, training.embedding, training.hidden)
    labelled_pages.sort(key=lambda page: len(page[1]))

    def compute_batch_gradients() -> Weights:
        # Batch pages of similar length, since the longest page determines the batch's run time.
        positions = rng.normal(
            rng.uniform(0, len(labelled_pages)),
            len(labelled_pages) / 20,
            training.batch_pages,
        )
        vectors, labels = zip(
            *[
                labelled_pages[index]
                for index in positions.astype(int) % len(labelled_pages)
            ]
        )
        return network.gradients(vectors, np.concatenate(labels))

    minimise(network.weights, compute_batch_gradients, training.steps, training.rate)
    return network
