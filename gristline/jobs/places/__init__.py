"""Jobs that extract venues and postal areas from stored web responses and analyse venues near rooms."""
