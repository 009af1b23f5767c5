SELECT mo_id AS moID, name AS MO_name, ratingmo_pokazatel, adm_id, detsad_id, detsad_alg_flag, map_id AS ID,
       control_unit_id
FROM municipalities
