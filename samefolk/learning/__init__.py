"""Record matching with learned weights, classifiers and representations."""
