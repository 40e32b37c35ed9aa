"""Text corpus preparation for language model training. Nothing else in classmill depends on this package."""
