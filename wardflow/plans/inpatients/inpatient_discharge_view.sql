-- One row per current inpatient.
with entries as (
    select nr_ficha, place, m.ds_setor as ward, m.dt_entrada_setor as since
    from (select *, unnest(movimentos) as m, generate_subscripts(movimentos, 1) as place from atendimento)
    where ie_tipo = 'I' and ward is not null and since is not null
), wards as (
    select nr_ficha, list(ward order by since, place) as wards from entries group by all
)
select nullif(concat(nr_prontuario, nr_pront_dv), '') as nr_registro, nm_pessoa as nm_cliente, dt_nascimento as dt_nasc,
       nr_ficha, ds_cid, wards[1] as ds_prim_setor, wards[-1] as ds_setor_atual, ds_clinica,
       date '2025-04-01' - dt_entrada::date as qt_dias_inter,
       (dt_prev_alta::date - date '2025-04-01')::text as qt_dias_prev_alta,
       if(dt_pedido_alta is null, 'N', 'S') as ie_pedido_alta_med,
       if(len([r for r in solicitacoes if r.tp_item in ('EXAME', 'CONSULTA') and r.dt_conclusao is null]) > 0, 'S', 'N')
           as ie_entrave_alta,
       ds_espec_med
from atendimento left join pessoa using (cd_pessoa) left join wards using (nr_ficha)
where ie_tipo = 'I' and dt_alta is null
