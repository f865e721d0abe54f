"""Jobs that evaluate stored predictions, blend them and export the scores."""
