SELECT client_id, nom, prenom FROM ${active_clients}
WHERE contains(lower(concat(client_id, ' ', nom, ' ', prenom)), 'él')
