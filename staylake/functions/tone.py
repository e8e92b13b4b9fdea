"""Lexicon-based sentiment scoring for English review sentences."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, signum, when

# Positive sentiment lexicon for guest reviews.
POSITIVE_WORDS = """
    affordable amazing attentive beautiful bright calm central charming cheap clean clear comfortable comfy
    complete convenient cosy cozy delightful easy enjoyed excellent fair fantastic fresh friendly generous
    gleaming good great handy helpful honest immaculate kind lively loved lovely modern modest nice peaceful
    perfect pleasant practical prompt quiet reasonable recommend relaxing responsive restful roomy safe scenic
    snug soft spacious spotless stocked superb thoughtful tidy warm welcoming wonderful worth
""".split()

# Negative sentiment lexicon for guest reviews.
NEGATIVE_WORDS = """
    awful bad bare broken careless cold confusing cramped creaky damp dark dirty disappointing drafty draughty
    dull dusty excessive expensive filthy gloomy grimy hard hidden horrible inflated leaking loud lumpy
    misleading moldy mouldy noisy overpriced poor remote rude rusty shabby slow smelly stained steep sticky
    stuffy terrible unclear uncomfortable unfair unfriendly unhelpful unresponsive unsafe worn worst
""".split()

# Words that invert the polarity of what follows. The suffix "n't" has the same effect.
NEGATIONS = ("hardly", "never", "no", "not")

_NEGATION_PATTERN = rf"(?:\b(?:{'|'.join(NEGATIONS)})|n['’]t)(?: \p{{L}}+){{0,2}}? (?:{'|'.join(POSITIVE_WORDS + NEGATIVE_WORDS)})\b"


def word_sentiment(word: Column) -> Column:
    """Return 1 for a positive word, -1 for a negative word and 0 otherwise."""
    return (
        when(word.isin(POSITIVE_WORDS), 1)
        .when(word.isin(NEGATIVE_WORDS), -1)
        .otherwise(0)
    )


def sentence_sentiment(sentence: Column, words: Column) -> Column:
    """Score a lowercase sentence as 1, -1 or 0 from its words. A negation before a sentiment word flips the sign."""
    net_score = aggregate(words, lit(0), lambda acc, word: acc + word_sentiment(word))
    return (
        signum(net_score) * when(sentence.rlike(_NEGATION_PATTERN), -1).otherwise(1)
    ).cast("int")
