"""Token encoding, counting and storage with pretrained vocabularies."""
