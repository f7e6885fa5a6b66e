"""DataFrame-in, DataFrame-out operators of the moderation workflow."""
