"""Token counting and packing of documents into training sequences."""
