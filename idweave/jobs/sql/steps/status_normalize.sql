SELECT ipp, statut, @status(statut) AS statut_nettoye FROM identifiants_ipp
