"""Parameters of the ranking pipeline, with the defaults of the original tool."""

from __future__ import annotations

from dataclasses import dataclass, field

from adrank.shipping import ship_by_value

ship_by_value(__name__)

# Scrape bookkeeping: ads expected per start URL of a search task.
EXPECTED_ADS_PER_SEARCH_URL = 500
# Relevance date used when a task sets none (every snapshot is relevant).
DEFAULT_RELEVANCE_DATE = "2000-01-01"
# Export column order of a snapshot file.
EXPORT_COLUMNS = ["title", "url", "salary", "date", "company", "description", "raw_description", "search_url", "depth"]
# The four keyword lists of a search task.
KEYWORD_LISTS = ["description_positive", "description_negative", "title_positive", "title_negative"]


# Spark's default English stop-word list (StopWordsRemover.loadDefaultStopWords("english")),
# 181 words in Spark's own order.
ENGLISH_STOP_WORDS = tuple("""
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers
herself it its itself they them their theirs themselves what which who whom this that these those am is are
was were be been being have has had having do does did doing a an the and but if or because as until while
of at by for with about against between into through during before after above below to from up down in out
on off over under again further then once here there when where why how all any both each few more most
other some such no nor not only own same so than too very s t can will just don should now i'll you'll he'll
she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're they're i've we've
you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't
shouldn't mustn't can't couldn't cannot could here's how's let's ought that's there's what's when's where's
who's why's would
""".split())


def english_stop_words() -> tuple[str, ...]:
    """The default stop-word list of the near-duplicate and model tokenisers."""
    return ENGLISH_STOP_WORDS


@dataclass(frozen=True)
class DedupParams:
    """Near-duplicate test: TF-IDF of word trigrams, cosine similarity above a threshold."""

    threshold: float = 0.5
    ngram: int = 3
    min_df_cutoff: int = 50          # grams in more than max(50, floor(0.02 n)) ads are dropped
    max_df_share: float = 0.02
    prefix_margin: float = 1e-9      # keeps the prefix filter exact under rounding


@dataclass(frozen=True)
class ModelParams:
    """Learning parameters of the salary and relevance models."""

    min_training_rows: int = 10
    test_share: float = 0.3
    min_df: int = 3
    max_ngram: int = 3
    inner_valid_share: float = 0.3   # of the training rows; they choose the number of trees
    most_trees: int = 1000
    patience: int = 50               # trees without a lower loss before boosting ends
    fit_rows: int = 20_000           # training rows of one task; larger tasks give an even sample of about as many
    seed: int = 7


@dataclass(frozen=True)
class RankParams:
    dedup: DedupParams = field(default_factory=DedupParams)
    model: ModelParams = field(default_factory=ModelParams)
