SELECT ligne_id, fichier, texte, motif FROM ${checked_lines} WHERE motif IS NOT NULL
