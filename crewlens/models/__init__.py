"""Machine learning models: skill classifiers, text components and the suitability regression."""
