"""Statistical and predictive models. Predictive models train on earlier years and score later ones."""
