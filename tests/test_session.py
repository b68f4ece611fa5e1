from unittest.mock import Mock

from loglens.session import checkpoint_root


def test_checkpoints_lie_below_the_warehouse_without_a_setting():
    session = Mock()
    session.conf.get.side_effect = lambda name, default=None: "/shared/warehouse/" if "warehouse" in name else default
    session.sparkContext.getCheckpointDir.return_value = None
    assert checkpoint_root(session) == "/shared/warehouse/_checkpoints"
    session.sparkContext.setCheckpointDir.assert_called_once_with("/shared/warehouse/_checkpoints")
    session.conf.set.assert_not_called()  # the setting cannot change in a running session
