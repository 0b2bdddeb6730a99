"""Document quality scoring from text statistics, trained on a labelled subset."""
