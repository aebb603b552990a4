-- One row per update and field that it changed. The images are read as JSON, so that no field has to be named.
with updates as (
    select distinct nr_alteracao, nm_tabela, nm_usuario, to_json(antes) as old_row, to_json(depois) as new_row
    from log_alteracao
    where ie_operacao = 'UPDATE'
), fields as (
    select *, old_row ->> nm_campo as old_value, new_row ->> nm_campo as new_value
    from (select *, unnest(json_keys(coalesce(old_row, new_row))) as nm_campo from updates)
)
select nr_alteracao, nm_campo, nm_tabela, nm_usuario,
       if(nm_campo = 'dt_obito', left(old_value, 19), old_value) as ds_antes,
       if(nm_campo = 'dt_obito', left(new_value, 19), new_value) as ds_depois
from fields
where old_value is distinct from new_value
