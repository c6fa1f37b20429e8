"""Field weights and models trained on match verdicts and labelled offers."""
