"""Text corpus jobs: cleaning, TF-IDF weighting, classification and topic modelling."""
