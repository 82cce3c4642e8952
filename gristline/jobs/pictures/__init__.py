"""Image jobs: manifests, tensors, classifiers and inference."""
