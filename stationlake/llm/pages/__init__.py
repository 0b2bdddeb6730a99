"""Extract visible text from web pages, approximating browser layout."""
