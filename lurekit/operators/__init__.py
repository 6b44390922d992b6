"""DataFrame operators: preparation, label and word statistics, scoring, classifier, monitoring."""
