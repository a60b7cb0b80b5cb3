"""Models trained on a corpus: topic models, classifiers and a proper noun tagger."""
